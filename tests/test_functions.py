import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from placelink.functions.jaro_winkler import score_columns
from placelink.functions.scores import name_similarity, floor_percent
from placelink.functions.transliteration import core_key, keys_of, link_key, name_key
from tests import brute_force
from tests.helpers import rows

texts = st.text("abcde ö北𠀀\0", max_size=14) | st.text("ab", max_size=300)


@pytest.mark.parametrize(
    "name, key",
    [
        ("Köln", "Koeln"),
        ("ÄÖÜ äöü ß", "AeOeUe aeoeue ss"),
        ("Łódź", "Lodz"),
        ("Þórshøfn Ærø", "Thorshofn Aero"),
        ("İzmır", "Izmir"),
        ("Θεσσαλονίκης Ψ", "Thessalonikis Ps"),
        ("Щёлково-Южный", "Shchelkovo-Iuzhnyi"),
        ("ЖЯЪ", "ZhIa"),
        ("ь", ""),
        ("ǖ", "u"),
        ("مؤتة", "مؤتة"),
        ("서울 北京𠀀", "서울 北京𠀀"),
        (" Rom\t", " Rom\t"),
        ("", ""),
    ],
)
def test_keys_are_independent_of_unicode_normalization_form(name, key):
    spellings = [unicodedata.normalize(form, name) for form in ("NFC", "NFD")]
    assert keys_of(pa.array([*spellings, None])).to_pylist() == [key, key, None]


def test_link_and_core_keys_normalize_case_padding_and_qualifiers(spark):
    names_df = spark.createDataFrame(
        [(" KÖLN <Rhein> ",), ("(Au)",), ("\tЄ, Ort",), (None,)], "name STRING"
    )
    assert rows(
        names_df.select(name_key("name"), link_key("name"), core_key("name"))
    ) == [
        (" KOeLN <Rhein> ", "koeln <rhein>", "koeln"),
        ("(Au)", "(au)", ""),
        ("\tЄ, Ort", "\tЄ, ort", "\tЄ"),
        (None, None, None),
    ]


@pytest.mark.parametrize(
    "left, right, score",
    [
        ("MARTHA", "MARHTA", 0.961111111),
        ("DWAYNE", "DUANE", 0.84),
        ("DIXON", "DICKSONX", 0.813333333),
        ("Pergamon", "Pergamum", 0.9),
        ("abcdwxyz", "abcdqrst", 0.666666667),
        ("abcdef", "bcadef", 0.944444444),
        ("Rom", "rom", 0.777777778),
        ("Anmentque", "Aioumente", 0.8),
        ("ab", "ba", 0.0),
        ("a", "a", 1.0),
        ("", "", 0.0),
        (None, "a", None),
    ],
)
def test_known_scores(left, right, score):
    columns = pa.array([left, right], pa.string()), pa.array([right, left], pa.string())
    assert score_columns(*columns).to_pylist() == [score, score]


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.tuples(texts, texts), max_size=30))
def test_vectorized_scores_match_scalar_reference(pairs):
    left, right = (
        pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)
    )
    expected = [brute_force.jaro_winkler(*pair) for pair in pairs]
    assert score_columns(left, right).to_pylist() == pytest.approx(expected, abs=1.1e-9)
    assert score_columns(left[1:], right[1:]).to_pylist() == pytest.approx(
        expected[1:], abs=1.1e-9
    )


def test_name_similarity_transliterates_before_scoring(spark):
    pairs_df = spark.createDataFrame(
        [("Köln", "Koeln"), ("ь", "ь"), ("Rom", None)], "a STRING, b STRING"
    )
    assert rows(pairs_df.select(name_similarity("a", "b"))) == [(1.0,), (0.0,), (None,)]


def test_floor_percent_is_exact_at_decimal_boundaries(spark):
    scores_df = spark.range(101).selectExpr(
        "int(id)", "id / 100 AS exact", "id / 100 - 1e-9 AS below"
    )
    result_df = scores_df.select(
        "id",
        floor_percent("exact"),
        floor_percent("exact", strictly=True),
        floor_percent("below"),
    )
    assert rows(result_df) == [(n, n, n - 1, n - 1) for n in range(101)]
