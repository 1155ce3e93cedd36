"""Property names and URI prefixes used in authority dumps."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Vocabulary:
    """``same_as_prefixes`` maps each ``owl_*`` column to the prefix of the URIs that populate it."""

    record_prefix: str
    terms: str
    same_as: str
    same_as_prefixes: Mapping[str, str]

    @property
    def preferred_names(self) -> str:
        return f"{self.terms}preferredNameForThePlaceOrGeographicName"

    @property
    def variant_names(self) -> str:
        return f"{self.terms}variantNameForThePlaceOrGeographicName"

    @property
    def old_numbers(self) -> str:
        return f"{self.terms}oldAuthorityNumber"


# Vocabulary of the ``dnb_dump`` table, which uses reserved example domains.
EXAMPLE_VOCABULARY = Vocabulary(
    record_prefix="https://authority.example/gnd/",
    terms="https://authority.example/terms#",
    same_as="http://vocab.example/owl#sameAs",
    same_as_prefixes={
        "owl_geonames": "https://geonames.example/",
        "owl_gnd": "https://authority.example/gnd/",
        "owl_loc": "http://loc.example/rwo/agents/",
        "owl_viaf": "http://viaf.example/viaf/",
        "owl_wikidata": "http://wikidata.example/entity/",
    },
)

# Vocabulary of the authority file's open data release.
PUBLISHED_VOCABULARY = Vocabulary(
    record_prefix="https://d-nb.info/gnd/",
    terms="https://d-nb.info/standards/elementset/gnd#",
    same_as="http://www.w3.org/2002/07/owl#sameAs",
    same_as_prefixes={
        "owl_geonames": "https://sws.geonames.org/",
        "owl_gnd": "https://d-nb.info/gnd/",
        "owl_loc": "http://id.loc.gov/rwo/agents/",
        "owl_viaf": "http://viaf.org/viaf/",
        "owl_wikidata": "http://www.wikidata.org/entity/",
    },
)

VOCABULARIES = {"example": EXAMPLE_VOCABULARY, "published": PUBLISHED_VOCABULARY}
