"""Command-line interface: run `python -m nightrate <command>`, or `spark-submit` with this package's `__main__.py`."""

import argparse
import json
import logging
import pkgutil
import time
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from nightrate.models.scoring import METRICS, metric_name
from nightrate.operators.cleaning import PRICE_PARSERS, ParseOptions
from nightrate.operators.monte_carlo import estimate_pi, random_points
from nightrate.operators.profiling import count_missing_per_column
from nightrate.plans.price_model import run_price_model, score_files
from nightrate.session import get_session
from nightrate.sources.csv_files import list_files, read_csv_table

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("nightrate").setLevel(logging.INFO)
    spark = get_session(f"nightrate {args.command}", web_ui=args.web_ui)
    start_time = time.perf_counter()
    args.run(spark, args).show(args.show, truncate=60)
    log.info("Finished in %.1f seconds.", time.perf_counter() - start_time)


def _run_price_model(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_price_model(
        list_files(spark, args.paths),
        args.output,
        params=dict(args.param),
        formula=args.formula,
        folds=args.folds,
        metric=args.metric,
        limit=args.limit,
        readings=ParseOptions(args.price_reading, args.count_half_baths),
        id_column=args.id_column,
    ).report


def _run_score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    parse_options = ParseOptions(args.price_reading, args.count_half_baths)
    files = list_files(spark, args.paths)
    return score_files(
        files, args.model, args.output, readings=parse_options, id_column=args.id_column
    )


def _run_profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return count_missing_per_column(read_csv_table(spark, args.paths))


def _run_pi(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return estimate_pi(
        random_points(spark, args.points, args.partitions, args.seed)
    ).drop("n_skipped")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result = args.job(spark, args.data_dir, **dict(args.set))
    if not args.write:
        return result
    result.write.parquet(args.write)
    return spark.read.parquet(args.write)


def _parse_value(text: str) -> Any:
    """Parse a JSON value such as a number, boolean or list, falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_setting(text: str) -> tuple[str, Any]:
    name, value = _parse_assignment(text)
    return name, _parse_value(value)


def _parse_parameter_list(text: str) -> tuple[str, list]:
    name, values = _parse_assignment(text)
    return name, [_parse_value(value) for value in values.split(",")]


def _resolve_job_function(name: str) -> Callable[..., DataFrame]:
    try:
        return pkgutil.resolve_name("nightrate.plans." + name.replace(".", ":"))
    except (ImportError, AttributeError, ValueError):
        raise argparse.ArgumentTypeError(
            f"there is no job {name!r} in nightrate.plans"
        ) from None


def _build_listing_file_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "paths",
        nargs="+",
        help="CSV files, gzipped or plain, or folders or patterns of them",
    )
    parser.add_argument(
        "--output", required=True, help="the folder that receives the result tables"
    )
    parser.add_argument(
        "--id-column", default="listing_id", help="the column that identifies a listing"
    )
    parser.add_argument(
        "--price-reading",
        choices=PRICE_PARSERS,
        default="amount",
        help="how price texts are read",
    )
    parser.add_argument(
        "--count-half-baths",
        action="store_true",
        help="read 'Half-bath' as 0.5, not as missing",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "nightrate", description="Price models for rental listings, on Spark."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=100,
        metavar="N",
        help="how many rows of the result to print",
    )
    parser.add_argument(
        "--web-ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    parent_parsers = [_build_listing_file_parser()]

    subparser = subparsers.add_parser(
        "price-model", parents=parent_parsers, help="compare price models on CSV files"
    )
    subparser.set_defaults(run=_run_price_model)
    subparser.add_argument(
        "--param",
        type=_parse_parameter_list,
        action="append",
        default=[],
        metavar="NAME=V1,V2",
        help="values to try in every family that has this parameter; may be repeated",
    )
    subparser.add_argument(
        "--formula",
        help="an R-style formula over the features, such as 'price ~ . + beds:bedrooms'",
    )
    subparser.add_argument(
        "--folds", type=int, default=2, help="the number of cross-validation folds"
    )
    subparser.add_argument(
        "--metric", type=metric_name, default="r2", help=f"one of {', '.join(METRICS)}"
    )
    subparser.add_argument(
        "--limit",
        type=int,
        help="use only this many train and test rows, for a trial run",
    )

    subparser = subparsers.add_parser(
        "score",
        parents=parent_parsers,
        help="price the listings of CSV files with a saved model",
    )
    subparser.set_defaults(run=_run_score)
    subparser.add_argument(
        "--model", required=True, help="the folder `model` that an earlier run wrote"
    )

    subparser = subparsers.add_parser(
        "profile", help="count the empty cells in each column of CSV files"
    )
    subparser.set_defaults(run=_run_profile)
    subparser.add_argument("paths", nargs="+", help="CSV files that share a header")

    subparser = subparsers.add_parser(
        "pi", help="estimate pi from random points, as a test of the cluster"
    )
    subparser.set_defaults(run=_run_pi)
    subparser.add_argument("--points", type=int, default=100_000_000)
    subparser.add_argument("--partitions", type=int)
    subparser.add_argument("--seed", type=int, default=0)

    subparser = subparsers.add_parser(
        "job", help="run a job on a folder of input tables"
    )
    subparser.set_defaults(run=_run_job)
    subparser.add_argument(
        "job",
        type=_resolve_job_function,
        help="module and function, such as fits.fit_linear",
    )
    subparser.add_argument("data_dir", help="the folder of the input tables")
    subparser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a keyword argument of the job",
    )
    subparser.add_argument(
        "--write",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    return parser
