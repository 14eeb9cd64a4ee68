"""Command-line interface. Each job is a subcommand with arguments derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from enum import Enum

from footfall.jobs import (
    communities,
    ingest,
    itemsets,
    prediction,
    refresh,
    reports,
    retraining,
    similarity,
    standard,
    tracking,
    upserts,
)
from footfall.plans.staging import scratch_scope
from footfall.session import build_session
from footfall.sources.files import SharedPath
from footfall.streaming import intake, ratings, reviews, sets

COMMANDS = (
    reports.explore_reviews,
    reports.rank_states,
    reports.sketch_reviews,
    ingest.ingest_reviews,
    ingest.ingest_businesses,
    ingest.ingest_ratings,
    ingest.export_state_pairs,
    ingest.export_latest_ratings,
    upserts.upsert_reviews,
    upserts.upsert_businesses,
    upserts.upsert_ratings,
    refresh.start_state_totals,
    refresh.refresh_state_ranking,
    itemsets.mine_baskets,
    itemsets.mine_large_baskets,
    itemsets.mine_each_state,
    itemsets.store_large_baskets,
    itemsets.refresh_itemsets,
    similarity.find_similar_businesses,
    similarity.store_signatures,
    similarity.update_similar_pairs,
    similarity.merge_double_listings,
    prediction.predict_ratings,
    prediction.blend_ratings,
    prediction.store_dictionary,
    prediction.store_profiles,
    prediction.train_factor_model,
    prediction.fold_in_users,
    retraining.refresh_rating_model,
    communities.store_user_graph,
    communities.find_cores,
    communities.find_blocks,
    communities.measure_separation,
    communities.rank_edges,
    communities.find_communities,
    communities.trace_division,
    tracking.track_communities,
    intake.follow_drop_folders,
    reviews.follow_review_totals,
    reviews.follow_top_reviewed,
    reviews.follow_state_ranking,
    reviews.follow_review_lines,
    ratings.follow_business_means,
    ratings.follow_rating_requests,
    sets.follow_watched_sets,
    sets.follow_similar_businesses,
    sets.follow_user_graph,
    standard.run_query,
    standard.rewrite_table,
    standard.list_superseded,
)


def build_parser(
    jobs: Sequence[Callable] = COMMANDS,
    prog: str = "footfall",
    description: str = "Mine a review site's data.",
) -> argparse.ArgumentParser:
    """Build a parser that maps required job parameters to positionals and the rest to options."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in jobs:
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=job_doc.split("\n")[0],
            description=job_doc,
        )
        subparser.set_defaults(job=job)
        _spark, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=parameter.annotation)
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=parameter.annotation,
                    default=parameter.default,
                    choices=_get_enum_choices(parameter.annotation),
                    help="default: %(default)s" if parameter.default != "" else None,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of :data:`COMMANDS`."""
    run_command(build_parser(), argv)


def run_command(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None = None
) -> None:
    """Run a subcommand of a :func:`build_parser` parser, then clean up its intermediate tables."""
    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = build_session(f"footfall {job.__name__}")
    for name, path in args.items():
        if name.endswith("output") and SharedPath(spark, path).exists():
            parser.error(f"{name} {path} exists already")
    with scratch_scope(spark):
        job(spark, **args)


def _get_enum_choices(annotation: type) -> list | None:
    return list(annotation) if issubclass(annotation, Enum) else None
