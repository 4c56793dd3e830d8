"""Model-ready train, validation and test sets, with one split shared by all targets."""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.configs import Config, load_config
from tillwise.jobs.ledger import require_valid_snapshots
from tillwise.models.contract import FeatureContract
from tillwise.models.preprocessing import Preprocessor
from tillwise.operators import splits
from tillwise.operators.quality import require_valid, violations
from tillwise.operators.snapshots import KEYS, DEFAULT_HORIZONS
from tillwise.session import run_concurrently
from tillwise.sources.buckets import BucketSpec
from tillwise.sources.outputs import Output, Version
from tillwise.sources.tables import Source, read_job_output, read_source

CONTRACT_FILE = "feature_contract.json"
PREPROCESSOR_FILE = "preprocessor.json"


@dataclass(frozen=True)
class Dataset:
    """A stored dataset with a `split` column, and its feature contract."""

    rows: DataFrame
    contract: FeatureContract

    def split(self, *names: str) -> DataFrame:
        """Return the rows of the named splits, reading only their partitions."""
        return self.rows.filter(col("split").isin(*names))


def read_dataset(spark: SparkSession, path: str) -> Dataset:
    """Read the latest output of `prepare_dataset`."""
    version = Output(spark, path).open()
    contract = FeatureContract.from_json(version.file(CONTRACT_FILE).read_json())
    return Dataset(version.read("sets"), contract)


def get_or_create_split(
    df: DataFrame,
    cutoffs: splits.Cutoffs,
    split_store: str,
    force: bool = False,
    buckets: int | None = None,
) -> tuple[Version, bool]:
    """Return the stored key-to-split assignment and whether an existing version was reused.

    The assignment is rebuilt if the keys, cutoffs or bucket count have changed, or if `force` is set.
    """
    output = Output(df.sparkSession, split_store)
    fingerprint, row_count = splits.key_fingerprint(df)
    metadata = {name: str(cutoff) for name, cutoff in asdict(cutoffs).items()}
    metadata.update(
        fingerprint=fingerprint,
        rows=row_count,
        **({"buckets": buckets} if buckets else {}),
    )
    if (
        not force
        and (latest_version := output.latest())
        and latest_version.facts == metadata
    ):
        return latest_version, True
    with output.publish() as version:
        assignment_df = splits.assign_time_split(df.select(*KEYS), cutoffs)
        if buckets:
            version.write_bucketed(
                "assignment", assignment_df, BucketSpec(buckets, KEYS)
            )
        else:
            version.write("assignment", assignment_df)
        version.facts.update(metadata)
    return version, False


def prepare_dataset(
    spark: SparkSession,
    snapshots: Source,
    output: str,
    split_store: str,
    target: str,
    train_end: date,
    validation_end: date,
    rebuild_split: bool = False,
    gap_days: int = 0,
    buckets: int | None = None,
) -> Version:
    """Write one target's chronological train, validation and test sets and their feature contract.

    `gap_days` drops the end of the training set, whose label windows overlap the later splits.
    `buckets` stores the split assignment bucketed by key. If the snapshots have the same bucket count,
    validating them and comparing and joining them with a reused split shuffles neither table.
    """
    if target not in DEFAULT_HORIZONS.labels:
        raise ValueError(
            f"Unknown target {target!r}; expected one of {DEFAULT_HORIZONS.labels}"
        )
    cutoffs = splits.Cutoffs(train_end, validation_end)
    contract = FeatureContract(target, DEFAULT_HORIZONS.features)
    snapshots_df = read_job_output(
        spark, snapshots, "snapshots", DEFAULT_HORIZONS.schema
    )
    require_valid_snapshots(snapshots_df)
    split_version, reused = get_or_create_split(
        snapshots_df, cutoffs, split_store, rebuild_split, buckets
    )
    if reused:
        assigned_df = splits.apply_split(snapshots_df, split_version.read("assignment"))
    else:
        # The assignment was just built from these rows, so the key check and join are redundant.
        assigned_df = splits.assign_time_split(snapshots_df, cutoffs)
    dataset_df = contract.select(
        splits.drop_training_gap(assigned_df, cutoffs, gap_days), "split"
    )

    with Output(spark, output).publish() as version:
        stored_df = version.write("sets", dataset_df, partition_by=["split"])
        reports = [
            splits.split_summary(stored_df, {"positive_rate": target}),
            splits.split_overlap(stored_df),
        ]
        summary, overlap = run_concurrently(
            spark, [report_df.collect for report_df in reports]
        )
        splits.check_split_order(summary)
        sizes = {f"{row.split}_rows": row.row_count for row in summary}
        rates = {f"{row.split}_positive_rate": row.positive_rate for row in summary}
        version.file(CONTRACT_FILE).write_json(
            asdict(contract) | asdict(cutoffs) | sizes | rates
        )
        overlap_counts = {
            f"{row.earlier_split}/{row.later_split}": row.shared_customers
            for row in overlap
        }
        version.facts.update(
            sizes,
            split=split_version.path,
            split_reused=reused,
            shared_customers=overlap_counts,
        )
    return version


def validate_features(
    spark: SparkSession,
    table: Source,
    contract: Config,
    output: str,
    strict: bool = False,
) -> Version:
    """Validate an input feature table against its contract; `strict` fails on any violation."""
    feature_contract = FeatureContract.from_json(load_config(spark, contract))
    with Output(spark, output).publish() as version:
        report_df = version.write(
            "checks",
            feature_contract.report(_read_features(spark, table, feature_contract)),
        )
        if strict:
            require_valid(report_df)
        version.facts["violations"] = violations(report_df)
    return version


def preprocess_features(
    spark: SparkSession,
    table: Source,
    contract: Config,
    output: str,
    train_before: date,
    sparse: bool = False,
) -> Version:
    """Impute, standardise and encode all rows, then save the features and the fitted preprocessor.

    The preprocessor is fitted on rows dated before `train_before`.
    `sparse` outputs each row's category indices instead of an indicator for every category.
    """
    feature_contract = FeatureContract.from_json(load_config(spark, contract))
    numeric = feature_contract.numeric_features
    categorical = feature_contract.categorical_features
    columns = [*feature_contract.identifier_columns, *numeric, *categorical]
    features_df = (
        _read_features(spark, table, feature_contract).select(*columns).distinct()
    )
    train_df = features_df.filter(col("snapshot_date") < train_before)
    preprocessor = Preprocessor.fit(train_df, numeric, categorical)
    with Output(spark, output).publish() as version:
        version.file(PREPROCESSOR_FILE).write_json(preprocessor.save(version.path))
        version.write("features", preprocessor.transform(features_df, sparse))
    return version


def _read_features(
    spark: SparkSession, table: Source, contract: FeatureContract
) -> DataFrame:
    required = [*contract.identifier_columns, *contract.features]
    return read_source(spark, table, contract.numeric_schema, required)
