"""The command line: ``python -m placelink COMMAND --store FOLDER ...``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from placelink.functions.scores import DEFAULT_THRESHOLD
from placelink.learning.spelling_rules import spelling_rules
from placelink.plans import (
    approximate,
    candidates,
    citations,
    clusters,
    links,
    listings,
    maintenance,
    quality,
)
from placelink.plans.deliveries import convert_to_json_lines
from placelink.plans.imports import ImportOptions, import_files
from placelink.plans.matching import (
    KINDS,
    backfill_edit_distances,
    append_new_matches,
    match_with_checkpoints,
    replace_matches,
)
from placelink.plans.merges import merge_place_dump, merge_record_dump
from placelink.plans.reports import export_report
from placelink.plans.reviews import apply_verdicts
from placelink.schemas import SCHEMAS
from placelink.sources.dumps import SOURCES
from placelink.sources.exports import export, write_csv
from placelink.sources.pages import ROWS_PER_PAGE, STYLESHEET, write_pages
from placelink.sources.store import Snapshot, Store
from placelink.sources.tables import read_parquet, run_sql
from placelink.sources.vocabulary import VOCABULARIES

# Jobs that need nothing but a store's tables.
ANALYSES = {
    "blocking": quality.blocking_losses,
    "clusters": clusters.connected_entries,
    "concordance": links.concordance,
    "coverage": quality.language_coverage,
    "duplicate-places": clusters.probable_duplicates,
    "duplicate-records": clusters.records_sharing_ids,
    "enrichments": links.enrichments,
    "families": clusters.name_families,
    "final-records": clusters.final_records,
    "geonames-links": links.geonames_links,
    "homonyms": quality.shared_names,
    "identifier-links": links.identifier_links,
    "integrity": maintenance.integrity_problems,
    "link-audit": quality.link_audit,
    "name-links": links.name_key_links,
    "name-profile": approximate.key_profile,
    "nearest-places": approximate.nearest_places,
    "repairs": citations.proposed_repairs,
    "resolved-citations": citations.resolved_citations,
    "spelling-rules": spelling_rules,
    "suggestions": candidates.suggestions,
    "thresholds": quality.precision_and_recall,
    "unlinked": links.records_without_links,
}

_FLAG_HELP = {
    "distances": "also fill in the edit distances of the matches",
    "dnb": "list the authority records",
    "gaz": "list the places",
    "json-lines": "read what the convert command wrote",
    "meta": "preferred names",
    "names": "variant names",
    "old-numbers": "also import the records' former numbers",
    "single-file": "write one file; for short results",
    "skip-existing": "import only ids that the store lacks, once each",
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("placelink").setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    options.run(SparkSession.builder.appName("placelink").getOrCreate(), options)


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append a gazetteer dump, an authority dump or both to a store."""
    paths = {
        source: path for source in SOURCES if (path := getattr(options, source.name))
    }
    how = ImportOptions(
        old_numbers=options.old_numbers,
        skip_existing=options.skip_existing,
        vocabulary=VOCABULARIES[options.vocabulary],
    )
    result = import_files(Store(spark, options.store), paths, how, options.json_lines)
    print(json.dumps(result.counts))


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a Parquet table of dump elements into a store, keeping each entry's latest version."""
    store = Store(spark, options.store)
    if options.gaz:
        merge_place_dump(store, read_parquet(spark, [options.gaz], SCHEMAS["gaz_dump"]))
    else:
        dump = read_parquet(spark, [options.dnb], SCHEMAS["dnb_dump"])
        merge_record_dump(store, dump, VOCABULARIES[options.vocabulary])


def _match(spark: SparkSession, options: argparse.Namespace) -> None:
    """Match preferred names (--meta), variant names (--names) or, by default, both."""
    store = Store(spark, _load_snapshot(spark, options).root)
    kinds = [kind for kind in KINDS if getattr(options, kind.name)] or KINDS
    if options.new_rows:
        for kind in kinds:
            append_new_matches(store, kind)
    elif options.parts:
        for kind in kinds:
            match_with_checkpoints(store, kind, options.threshold, options.parts)
    else:
        replace_matches(store, kinds, options.threshold)
    if options.distances:
        for kind in kinds:
            backfill_edit_distances(store, kind)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write each record's best stored match as CSV."""
    export_report(
        _load_snapshot(spark, options),
        options.output,
        meta=options.meta,
        names=options.names,
        threshold=options.threshold,
        limit=options.limit,
        single_file=options.single_file,
    )


def _page(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write one catalogue, or by default both, as a folder of numbered web pages."""
    catalogues = {"dnb": listings.record_pages, "gaz": listings.place_pages}
    names = [name for name in catalogues if getattr(options, name)] or catalogues
    chosen = [
        catalogues[name](_load_snapshot(spark, options), options.limit)
        for name in names
    ]
    write_pages(chosen, options.output, options.rows_per_page, options.stylesheet)


def _review(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the cited ids that reviewers confirmed, and withdraw those that they rejected."""
    proposals = read_parquet(spark, [options.pairs], SCHEMAS["candidate_pairs"])
    outcome = apply_verdicts(
        Store(spark, _load_snapshot(spark, options).root), proposals
    )
    print(json.dumps(dict(outcome.groupBy("action").count().collect())))


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL over a store's tables; show the first rows or write all of them as CSV."""
    result = run_sql(_load_snapshot(spark, options), options.query)
    if options.output:
        write_csv(result, options.output, single_file=options.single_file)
    else:
        result.show(truncate=False)


def _analyze(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the linking and quality jobs, and write its result as Parquet."""
    export(
        ANALYSES[options.job](_load_snapshot(spark, options)), options.output, "parquet"
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep one row per place, record, name and identifier."""
    maintenance.deduplicate_store(Store(spark, _load_snapshot(spark, options).root))


def _convert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the JSON documents of one dump as JSON Lines."""
    source = next(source for source in SOURCES if getattr(options, source.name))
    convert_to_json_lines(spark, source, getattr(options, source.name), options.output)


def _load_snapshot(spark: SparkSession, options: argparse.Namespace) -> Snapshot:
    snapshot = Store(spark, options.store).snapshot()
    if not snapshot.version:
        raise SystemExit(f"there is no store in {options.store}")
    return snapshot


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="placelink", description="Link places to authority records."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run, *paths: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        added.add_argument("-v", "--verbose", action="store_true", help="log progress")
        for path in paths:
            added.add_argument(f"--{path}", required=True, metavar="PATH")
        return added

    def switches(target, *names: str) -> None:
        for name in names:
            target.add_argument(f"--{name}", action="store_true", help=_FLAG_HELP[name])

    importing = command(_import, "store")
    switches(importing, "old-numbers", "skip-existing", "json-lines")
    merging = command(_merge, "store")
    for target in (importing, merging):
        target.add_argument("--vocabulary", choices=VOCABULARIES, default="published")
    converting = command(_convert, "output").add_mutually_exclusive_group(required=True)
    for target in (
        importing,
        converting,
        merging.add_mutually_exclusive_group(required=True),
    ):
        target.add_argument(
            "--gaz", metavar="PATH", help="gazetteer dump: a file or a folder"
        )
        target.add_argument(
            "--dnb", metavar="PATH", help="authority dump: a file or a folder"
        )

    matching = command(_match, "store")
    switches(matching, "meta", "names", "distances")
    mode = matching.add_mutually_exclusive_group()
    mode.add_argument(
        "--new-rows", action="store_true", help="only add the matches of new rows"
    )
    mode.add_argument(
        "--parts", type=int, help="work in this many parts, and resume after a stop"
    )

    exporting = command(_export, "store", "output")
    switches(exporting.add_mutually_exclusive_group(required=True), "meta", "names")
    exporting.add_argument(
        "--limit", type=int, default=0, help="number of records; 0 for all"
    )
    switches(exporting, "single-file")
    for target in (matching, exporting):
        target.add_argument("--threshold", type=float, default=DEFAULT_THRESHOLD)

    paging = command(_page, "store", "output")
    switches(paging, "gaz", "dnb")
    paging.add_argument(
        "--limit", type=int, default=-1, help="number of rows; negative for all"
    )
    paging.add_argument("--rows-per-page", type=int, default=ROWS_PER_PAGE)
    paging.add_argument("--stylesheet", metavar="URL", default=STYLESHEET)

    querying = command(_sql, "store")
    querying.add_argument("query")
    querying.add_argument("--output", metavar="PATH")
    switches(querying, "single-file")

    command(_analyze, "store", "output").add_argument("job", choices=ANALYSES)
    command(_compact, "store")
    command(_review, "store", "pairs")
    return parser
