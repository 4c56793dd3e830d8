"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import json
import logging
import pkgutil
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tillwise.jobs import (
    affinity,
    attribution,
    datasets,
    experiments,
    ledger,
    marketing,
    monitoring,
    results,
    retraining,
    reviews,
    scoring,
    segments,
    training,
)
from tillwise.session import build_session
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.outputs import Version
from tillwise.streaming import totals
from tillwise.streaming.attribution import stream_attribution
from tillwise.streaming.scoring import stream_scores
from tillwise.streaming.sessions import stream_sessions

JOBS = (
    ledger.ingest_extracts,
    ledger.build_snapshots,
    ledger.refresh_snapshots,
    ledger.build_features,
    segments.segment_customers,
    affinity.find_product_affinities,
    datasets.prepare_dataset,
    datasets.validate_features,
    datasets.preprocess_features,
    training.train_classifier,
    training.tune_classifier,
    training.evaluate_routed,
    training.compare_families,
    training.list_runs,
    training.explain_predictions,
    training.train_regressor,
    training.publish_trees,
    training.train_event_classifier,
    scoring.register_model,
    scoring.register_run,
    scoring.batch_score,
    scoring.explain_scores,
    scoring.update_current_scores,
    scoring.export_target_list,
    monitoring.evaluate_scores,
    monitoring.recalibrate_scores,
    monitoring.monitor_model,
    monitoring.monitor_saved_model,
    monitoring.decide_promotion,
    retraining.retrain_monthly,
    retraining.roll_back,
    monitoring.report_latency,
    attribution.attribute_journeys,
    attribution.map_categories,
    attribution.count_behaviors,
    attribution.attribute_items,
    attribution.attribute_privately,
    experiments.build_analysis_table,
    experiments.read_out_experiments,
    experiments.score_uplift,
    experiments.plan_sample_sizes,
    marketing.report_channels,
    marketing.add_ctr_cpc,
    marketing.profile_campaigns,
    marketing.report_campaign_returns,
    marketing.project_media_plans,
    marketing.fit_marketing_mix,
    marketing.allocate_budgets,
    reviews.label_reviews,
    reviews.export_reviews,
    reviews.summarise_reviews,
    totals.stream_customer_lifetimes,
    totals.stream_channel_conversions,
    totals.stream_latency_budget,
    stream_attribution,
    stream_scores,
    stream_sessions,
    results.run_query,
    results.show,
)

# Option parsers by annotated type. Callables are specified as `package.module:function`.
_CONVERTERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    Callable: pkgutil.resolve_name,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillwise", description="Customer and marketing analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **_build_argument_kwargs(parameter),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, print its output path and metadata if any, and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    try:
        result = options.pop("job")(
            SparkSession.getActiveSession() or build_session(), **options
        )
    except (ValueError, FileNotFoundError) as error:
        print(f"tillwise: {error}", file=sys.stderr)
        return 1
    if isinstance(result, Version | KeyedTable):
        print(json.dumps({"path": result.path, **result.facts}, indent=2, default=str))
    return 0


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if typing.get_origin(annotation) is Sequence:
        kwargs["nargs"], (annotation,) = "+", typing.get_args(annotation)
    candidate_types = [
        annotation,
        typing.get_origin(annotation),
        *typing.get_args(annotation),
    ]
    return kwargs | {
        "type": next(
            (parse for t, parse in _CONVERTERS.items() if t in candidate_types), str
        )
    }
