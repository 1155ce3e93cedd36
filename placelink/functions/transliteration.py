"""Transliterate names into match keys so that spellings in different scripts can be compared."""

import re
import string
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, regexp_extract, translate, trim
from pyspark.sql.types import StringType


def _parse_char_map(pairs: str) -> dict[str, str]:
    return dict(pair.split("=") for pair in pairs.split())


# German umlauts and sharp s, which are expanded before accents are stripped.
GERMAN = _parse_char_map("ä=ae ö=oe ü=ue Ä=Ae Ö=Oe Ü=Ue ß=ss")

# Transliterations of the lowercase letters that remain after accents are stripped.
LATIN = _parse_char_map("æ=ae ı=i ł=l ø=o þ=th")
GREEK = _parse_char_map(
    "α=a β=b γ=g δ=d ε=e ζ=z η=i θ=th ι=i κ=k λ=l μ=m ν=n ξ=x ο=o π=p ρ=r σ=s ς=s τ=t υ=y φ=f "
    "χ=ch ψ=ps ω=o"
)
CYRILLIC = _parse_char_map(
    "а=a б=b в=v г=g д=d е=e ж=zh з=z и=i к=k л=l м=m н=n о=o п=p р=r с=s т=t у=u ф=f х=kh ц=ts "
    "ч=ch ш=sh щ=shch ъ= ы=y ь= э=e ю=iu я=ia"
)

_LOWERCASE_MAP = LATIN | GREEK | CYRILLIC
_UPPERCASE_MAP = {
    letter.upper(): spelling.capitalize() for letter, spelling in _LOWERCASE_MAP.items()
}
_TRANSLATION_TABLE = str.maketrans(_LOWERCASE_MAP | _UPPERCASE_MAP)
_ACCENTS = re.compile(f"[{chr(0x0300)}-{chr(0x036F)}]")


def name_key(name: Column | str) -> Column:
    """Build the match key used to compare names.

    Expands umlauts, strips other accents, and transliterates Greek and Cyrillic to Latin. Case,
    whitespace and other scripts are preserved so that unrelated names do not collide on one key.
    Composed and decomposed forms produce the same key, and nulls are preserved.

    Uses an Arrow UDF because Spark has no Unicode normalization. The UDF is marked
    nondeterministic so that filtering on the key does not evaluate it twice.
    """
    return arrow_udf(keys_of, StringType()).asNondeterministic()(name)


def link_key(name: Column | str) -> Column:
    """Return the match key with ASCII letters lowercased and surrounding spaces trimmed."""
    return normalize_key(name_key(name))


def core_key(name: Column | str) -> Column:
    """Return the link key without its qualifier.

    For example, ``Au (Tal)``, ``Au <Tal>`` and ``AU, Ort`` all map to ``au``.
    """
    return normalize_key(strip_qualifier(name_key(name)))


def normalize_key(key: Column | str) -> Column:
    """Lowercase ASCII letters and trim leading and trailing spaces."""
    return trim(translate(key, string.ascii_uppercase, string.ascii_lowercase))


def strip_qualifier(key: Column | str) -> Column:
    """Return the text before the first ``(``, ``<`` or comma."""
    return regexp_extract(key, "^[^(<,]*", 0)


def keys_of(names: pa.Array) -> pa.Array:
    """Compute match keys for a batch. ASCII names pass through without conversion to Python."""
    non_ascii = pc.invert(pc.string_is_ascii(names)).fill_null(False)
    keys = [_transliterate(name) for name in names.filter(non_ascii).to_pylist()]
    return pc.replace_with_mask(names, non_ascii, pa.array(keys, names.type))


def _transliterate(name: str) -> str:
    name = unicodedata.normalize("NFC", name)
    for letter, spelling in GERMAN.items():
        name = name.replace(letter, spelling)
    unaccented = _ACCENTS.sub("", unicodedata.normalize("NFD", name))
    return unicodedata.normalize("NFC", unaccented).translate(_TRANSLATION_TABLE)
