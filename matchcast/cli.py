"""The command line: run and refresh the workflow, predict or price a week, or run a ready-made query."""

import argparse
import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from matchcast.config import DEFAULT_SPLIT, SeasonSplit
from matchcast.market.lines import SpreadSignConventions
from matchcast.market.overlays import EXPORT_THRESHOLDS, OverlayThresholds
from matchcast.operators.one_hot import MAX_ONE_HOT_COLUMNS
from matchcast.plans.ingest import land_feeds
from matchcast.plans.pricing import price_slate
from matchcast.plans.refresh import refresh_week
from matchcast.plans.review import review_season
from matchcast.plans.workflow import STAGES, Workflow
from matchcast.queries.catalog import all_queries
from matchcast.runtime import scratch
from matchcast.session import build_session
from matchcast.sources.feeds import Feeds
from matchcast.sources.tables import write_table


def _cmd_land(spark: SparkSession, args: argparse.Namespace) -> None:
    land_feeds(Feeds(spark, args.feeds), args.out, args.seasons).show(
        3 * len(args.seasons)
    )


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    split = SeasonSplit(tuple(args.train), args.valid, args.test, args.live)
    feeds = Feeds(spark, args.feeds, args.seasons, dates_per_row=args.dates_per_row)
    signs = SpreadSignConventions(**dict.fromkeys(args.positive_favourites, 1))
    options = {
        name: getattr(args, name) for name in ("joint", "max_venue_columns", "buckets")
    }
    workflow = Workflow(
        feeds,
        args.base,
        split,
        args.today,
        args.packed,
        args.point_in_time,
        signs=signs,
        **options,
    )
    if args.stages:
        workflow.run(*args.stages)
    else:
        workflow.run_all().orderBy("stage_no").show(truncate=False)


def _cmd_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    updates = replace(
        Workflow.load(spark, args.base).feeds, folder=args.pulls, paths={}
    )
    refresh_week(
        args.base,
        updates.read_or_empty("schedule_updates"),
        updates.read_or_empty("play_updates"),
        args.today,
    )


def _cmd_price(spark: SparkSession, args: argparse.Namespace) -> None:
    workflow = Workflow.load(spark, args.base)
    responses_df = workflow.feeds.with_path("odds_responses", args.replies)[
        "odds_responses"
    ]
    price_slate(
        workflow.forecaster(),
        workflow.pinned,
        responses_df,
        args.season,
        args.week,
        args.at,
        args.out,
        signs=workflow.signs,
    )


def _cmd_review(spark: SparkSession, args: argparse.Namespace) -> None:
    workflow = Workflow.load(spark, args.base)
    review_season(
        workflow.forecaster(), workflow.pinned["schedules"], args.out, workflow.split
    )


def _cmd_predict(spark: SparkSession, args: argparse.Namespace) -> None:
    workflow = Workflow.load(spark, args.base)
    slate_args = (args.season, args.week, args.out)
    if args.market:
        thresholds = OverlayThresholds(*args.probability, *args.edge)
        lines_df = workflow.read("attach_market_lines")
        workflow.forecaster().predict_blended(
            *slate_args, lines_df, thresholds, args.blend_weight, args.align_scores
        )
    else:
        workflow.forecaster().predict_pure(*slate_args, args.align_scores)


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = all_queries()[args.name](spark, args.feeds)
    if args.out:
        write_table(result_df, args.out)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matchcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.set_defaults(job=_cmd_query)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("--feeds", required=True, help="folder of the feeds")
    query.add_argument(
        "--out",
        help="Parquet or .csv path for the result; without it, the first rows are shown",
    )

    land = subparsers.add_parser(
        "land", help="copy seasons of the feeds into a raw layer"
    )
    land.set_defaults(job=_cmd_land)
    land.add_argument("--feeds", required=True, help="folder of the feeds")
    land.add_argument("--out", required=True, help="folder of the raw layer")
    land.add_argument("--seasons", required=True, type=int, nargs="+")

    run = subparsers.add_parser(
        "run", help="run or resume the workflow from feeds to picks"
    )
    run.set_defaults(job=_cmd_run)
    run.add_argument("--feeds", required=True, help="folder of the feeds")
    run.add_argument("--base", required=True, help="folder for all outputs")
    run.add_argument(
        "--stages",
        nargs="+",
        choices=STAGES,
        metavar="STAGE",
        help="stop after these stages",
    )
    run.add_argument(
        "--seasons", type=int, nargs="+", help="seasons to read (default: all)"
    )
    run.add_argument("--train", type=int, nargs="+", default=DEFAULT_SPLIT.train)
    run.add_argument("--valid", type=int, default=DEFAULT_SPLIT.valid)
    run.add_argument("--test", type=int, default=DEFAULT_SPLIT.test)
    run.add_argument(
        "--live",
        type=int,
        default=DEFAULT_SPLIT.live,
        help="season that receives picks",
    )
    run.add_argument("--today", type=dt.date.fromisoformat, default=dt.date.today())
    run.add_argument(
        "--packed",
        action="store_true",
        help="keep the play-based features in array columns",
    )
    run.add_argument(
        "--point-in-time",
        action="store_true",
        help="give the score models pre-game knowledge only",
    )
    run.add_argument(
        "--joint",
        action="store_true",
        help="pick winners with the model on every feature",
    )
    run.add_argument(
        "--max-venue-columns",
        type=int,
        default=MAX_ONE_HOT_COLUMNS,
        help="most roofs and surfaces",
    )
    run.add_argument(
        "--buckets",
        type=int,
        help="buckets of the team-week tables (default: by games and cores)",
    )
    run.add_argument(
        "--dates-per-row",
        action="store_true",
        help="give each game its first valid date of any column",
    )
    source_kwargs = {"nargs": "+", "choices": ("schedule", "odds"), "default": ()}
    run.add_argument(
        "--positive-favourites",
        help="sources that give a home favourite a positive spread",
        **source_kwargs,
    )

    refresh = subparsers.add_parser(
        "refresh", help="merge new pulls and reissue the picks without retraining"
    )
    refresh.set_defaults(job=_cmd_refresh)
    refresh.add_argument("--base", required=True, help="folder of the workflow")
    refresh.add_argument(
        "--pulls",
        required=True,
        help="folder with schedule_updates, play_updates or both",
    )
    refresh.add_argument("--today", type=dt.date.fromisoformat, default=dt.date.today())

    price = subparsers.add_parser(
        "price", help="export overlays from raw replies of the odds service"
    )
    price.set_defaults(job=_cmd_price)
    price.add_argument("--base", required=True, help="folder of the workflow")
    price.add_argument("--replies", required=True, help="table of the replies")
    price.add_argument("--out", required=True, help="folder for the weekly sheets")
    price.add_argument("--season", required=True, type=int)
    price.add_argument("--week", type=int, help="default: every week of the season")
    price.add_argument(
        "--at",
        type=dt.datetime.fromisoformat,
        default=dt.datetime.now(),
        help="ignore later replies",
    )

    review = subparsers.add_parser(
        "review", help="review the saved models on the test season"
    )
    review.set_defaults(job=_cmd_review)
    review.add_argument("--base", required=True, help="folder of the workflow")
    review.add_argument(
        "--out",
        required=True,
        help="folder for the reliability table and the disagreements",
    )

    predict = subparsers.add_parser(
        "predict", help="export picks or overlays from a finished workflow"
    )
    predict.set_defaults(job=_cmd_predict)
    predict.add_argument("--base", required=True, help="folder of the workflow")
    predict.add_argument("--out", required=True, help="folder for the weekly sheets")
    predict.add_argument("--season", required=True, type=int)
    predict.add_argument("--week", type=int, help="default: every week of the season")
    predict.add_argument(
        "--align-scores",
        action="store_true",
        help="tilt the margin towards the favourite",
    )
    predict.add_argument(
        "--market",
        action="store_true",
        help="blend with the market and export overlays",
    )
    predict.add_argument(
        "--blend-weight", type=float, help="override the saved weight of the stack"
    )
    range_kwargs = {"type": float, "nargs": 2, "metavar": ("LOW", "HIGH")}
    predict.add_argument(
        "--probability",
        default=(EXPORT_THRESHOLDS.prob_low, EXPORT_THRESHOLDS.prob_high),
        **range_kwargs,
    )
    predict.add_argument(
        "--edge",
        default=(EXPORT_THRESHOLDS.edge_min, EXPORT_THRESHOLDS.edge_max),
        **range_kwargs,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("matchcast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch(spark, args.command):
        args.job(spark, args)
