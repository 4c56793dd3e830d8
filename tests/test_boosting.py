from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from tests.support import assert_rows_equal
from tillwise.models import boosting, growth, lockstep
from tillwise.models.contract import FeatureContract
from tillwise.models.model import Model, TrainingSet
from tillwise.models.settings import ModelSettings
from tillwise.session import run_concurrently, session_settings

CLASSIFICATION_CONTRACT = FeatureContract(
    "y", ("a", "b", "c"), identifier_columns=("id",)
)
REGRESSION_CONTRACT = replace(
    CLASSIFICATION_CONTRACT, target="amount", target_type="continuous"
)
LEAFWISE_SETTINGS = ModelSettings(
    "boosted", "balanced", trees=3, leaves=6, min_leaf_rows=12, learning_rate=0.3
)
SUBSAMPLED_SETTINGS = replace(
    LEAFWISE_SETTINGS, trees=9, leaves=3, row_fraction=0.7, feature_fraction=0.67
)


@pytest.fixture
def sample(table):
    """Build a dataset with low-cardinality features, so every possible threshold is a split candidate."""
    rng = np.random.default_rng(1)
    x = rng.integers(0, 12, (600, 3)).astype(float)
    signal = np.sin(x[:, 0] / 2) + (x[:, 1] > 7) * x[:, 2] / 5 - 1
    y = (rng.random(600) < 1 / (1 + np.exp(-signal))).astype(int)
    amount = 50 * signal + rng.normal(0, 5, 600)
    schema = "id int, a double, b double, c double, y int, amount double"
    return (
        table(schema, zip(range(600), *x.T, y, amount)),
        x,
        {"y": y, "amount": amount},
    )


def fit_trees_brute_force(
    x, y, settings: ModelSettings, is_binary: bool
) -> list[tuple]:
    weights = (len(y) / 2 / np.bincount(y))[y] if is_binary else np.ones(len(y))
    raw_scores = np.full(len(y), 0.0 if is_binary else y.mean())
    node_rows = []
    for tree in range(1, settings.trees + 1):
        p = 1 / (1 + np.exp(-raw_scores))
        g, h = (
            (weights * (p - y), weights * p * (1 - p))
            if is_binary
            else (raw_scores - y, weights)
        )
        masks, splits = {1: np.ones(len(y), bool)}, {}

        def score_leaf(mask: np.ndarray) -> float:
            is_allowed = (
                mask.sum() >= settings.min_leaf_rows
                and h[mask].sum() >= settings.min_leaf_hessian
            )
            return (
                g[mask].sum() ** 2 / (h[mask].sum() + settings.leaf_penalty)
                if is_allowed
                else -np.inf
            )

        while len(splits) + 1 != settings.leaves:
            candidates = [
                (
                    score_leaf(mask & (x[:, k] <= threshold))
                    + score_leaf(mask & (x[:, k] > threshold))
                    - score_leaf(mask),
                    node,
                    k,
                    threshold,
                )
                for node, mask in masks.items()
                if node not in splits and node.bit_length() - 1 != settings.max_depth
                for k in range(3)
                for threshold in np.arange(11) + 0.5
            ]
            gain, node, k, threshold = max(
                candidates, key=lambda candidate: candidate[0], default=(0, 0, 0, 0)
            )
            if gain <= 1e-9:
                break
            splits[node] = "abc"[k], threshold
            masks |= {
                2 * node: masks[node] & (x[:, k] <= threshold),
                2 * node + 1: masks[node] & (x[:, k] > threshold),
            }
        for node, mask in masks.items():
            value = (
                -settings.learning_rate
                * g[mask].sum()
                / (h[mask].sum() + settings.leaf_penalty)
            )
            sums = int(mask.sum()), g[mask].sum(), h[mask].sum()
            node_rows.append(
                (tree, node, *splits.get(node, (None, None)), *sums, value)
            )
            raw_scores = raw_scores + value * mask * (node not in splits)
    return node_rows


def test_tree_nodes_match_exhaustive_split_search(spark, sample):
    df, x, targets = sample
    variants = [
        LEAFWISE_SETTINGS,
        replace(LEAFWISE_SETTINGS, leaves=15, leaf_penalty=7.0),
        replace(
            LEAFWISE_SETTINGS,
            leaves=-1,
            max_depth=3,
            min_leaf_rows=1,
            min_leaf_hessian=15.0,
            leaf_penalty=1.0,
        ),
    ]
    training_sets = [
        TrainingSet(df, contract)
        for contract in (CLASSIFICATION_CONTRACT, REGRESSION_CONTRACT)
    ]
    requests = [
        (training_set, settings)
        for training_set in training_sets
        for settings in variants
    ]
    for (training_set, settings), model in zip(
        requests, TrainingSet.fit_together(requests)
    ):
        contract = training_set.contract
        expected = fit_trees_brute_force(
            x, targets[contract.target], settings, contract.is_binary
        )
        assert_rows_equal(model.tree_table(spark), expected, rel=1e-6)


def test_trees_are_independent_of_proposals_and_partitioning(
    spark, sample, monkeypatch
):
    expected = (
        TrainingSet(sample[0], CLASSIFICATION_CONTRACT)
        .fit(SUBSAMPLED_SETTINGS)
        .estimator
    )
    monkeypatch.setattr("tillwise.models.model.fitting_partitions", lambda rows: 3)
    training_set = TrainingSet(sample[0], CLASSIFICATION_CONTRACT)
    with session_settings(spark, {boosting.PROPOSAL_ROWS: "0"}):
        assert training_set.fit(SUBSAMPLED_SETTINGS).estimator == expected
    monkeypatch.setattr(boosting, "_FAN_IN", 2)
    with session_settings(spark, {boosting.PROPOSAL_ROWS: "150"}):
        assert (
            training_set.fit(replace(SUBSAMPLED_SETTINGS, trees=3)).estimator.nodes
            == expected.nodes[:3]
        )

    sample_sizes = [tree[0].row_count for tree in expected.nodes]
    assert len(set(sample_sizes)) > 4 and np.mean(sample_sizes) == pytest.approx(
        0.7 * 600, rel=0.05
    )


def test_each_tree_splits_only_on_its_sampled_features(sample):
    settings = replace(LEAFWISE_SETTINGS, trees=9, feature_fraction=0.34)
    trees = (
        TrainingSet(sample[0], CLASSIFICATION_CONTRACT).fit(settings).estimator.nodes
    )
    used_features = [{node.feature for node in tree} - {None} for tree in trees]
    assert set(map(len, used_features)) == {1} and set.union(*used_features) == {
        0,
        1,
        2,
    }


def test_batched_fits_take_one_pass_per_level_of_deepest_tree(
    spark, sample, monkeypatch
):
    passes = []
    original_grow = boosting._grow_from_all_rows
    monkeypatch.setattr(
        boosting,
        "_grow_from_all_rows",
        lambda *args: passes.append(1) or original_grow(*args),
    )
    folds = [
        TrainingSet(sample[0].filter(f"id % 2 = {k}"), CLASSIFICATION_CONTRACT)
        for k in range(2)
    ]
    variants = [
        replace(LEAFWISE_SETTINGS, trees=2, leaves=-1, max_depth=depth)
        for depth in (1, 2, 3)
    ]
    with session_settings(spark, {boosting.PROPOSAL_ROWS: "0"}):
        TrainingSet.fit_together(
            [(fold, settings) for fold in folds for settings in variants]
        )
    assert len(passes) == 2 * 3


def test_trees_split_on_most_frequent_categories_of_high_cardinality_feature(
    spark, folder
):
    df = spark.range(30_000).selectExpr(
        "id", "IF(id % 2 = 0, id % 6, id) AS c", "int(id % 6 = 4) AS y"
    )
    contract = FeatureContract("y", (), ("c",), identifier_columns=("id",))
    TrainingSet(df, contract).fit(replace(LEAFWISE_SETTINGS, bins=8)).save(
        spark, folder
    )
    model = Model.load(spark, folder)
    assert len(model.preprocessor.names()) == 8
    assert model.predict(df).filter("int(score > 0.5) <> y").isEmpty()


def test_extra_trees_add_only_one_job_per_pass_on_large_input(
    spark, sample, monkeypatch
):
    passes = []
    original_grow = boosting._grow_from_all_rows
    monkeypatch.setattr(
        boosting,
        "_grow_from_all_rows",
        lambda *args: passes.append(1) or original_grow(*args),
    )
    monkeypatch.setattr(boosting, "_TREES_BETWEEN_STORES", 2)
    training_set = TrainingSet(sample[0], CLASSIFICATION_CONTRACT)
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()

    def count_overhead_jobs(num_trees: int) -> int:
        before = scheduler.numTotalJobs() - len(passes)
        training_set.fit(replace(LEAFWISE_SETTINGS, trees=num_trees))
        return scheduler.numTotalJobs() - len(passes) - before

    with session_settings(spark, {boosting.PROPOSAL_ROWS: "150"}):
        assert count_overhead_jobs(5) == count_overhead_jobs(1)


def test_identically_binned_rows_are_deduplicated_with_counts(spark):
    df = spark.range(3_000).selectExpr(
        "array(double(id)) AS inputs", "double(id % 2) label", "id AS lot"
    )
    source = boosting._BlockSource(boosting.Examples(df, 3_000, 1), 300, drawn=False)
    blocks = boosting._build_blocks(
        [source], [df], [[np.arange(9.5, 2_990, 10)]]
    ).collect()
    stored_rows = [
        row
        for block in blocks
        for row in zip(block["bins"][0], block["labels"], block["counts"])
    ]
    assert sorted(stored_rows) == [
        (bin_index, label, 5) for bin_index in range(300) for label in (0, 1)
    ]


@pytest.mark.parametrize("leaves", [15, 300])
def test_speculative_splits_save_rounds_when_correct_and_never_change_tree(leaves):
    rng = np.random.default_rng(2)
    feature_mask = np.ones(3, bool)
    bins = rng.integers(0, 12, (3, 2_000), np.uint8)
    settings = ModelSettings("boosted", leaves=leaves)

    def count_rounds(row_stats: np.ndarray, speculative_splits: dict) -> int:
        builder = growth.IncrementalTreeBuilder(
            settings, feature_mask, speculative_splits
        )
        rounds = 0
        finished = False
        while not finished:
            histogram_request = builder.survey()
            rounds = rounds + 1
            groups = growth.assign_groups(histogram_request, bins)
            mask = groups > 0
            histograms = growth.compute_histograms(
                bins[:, mask],
                row_stats[:, mask],
                12,
                groups[mask],
                len(histogram_request[1]) - 1,
            )
            tree, finished = builder.extend(histograms)
        assert np.array_equal(
            tree,
            growth.grow_tree(
                *growth.make_splitter_from_rows(bins, row_stats, 12),
                settings,
                feature_mask,
            )[0],
        )
        speculative_splits.update(builder.splits)
        return rounds

    split_cache = {}
    for gradients in rng.integers(-9, 10, 2_000) + rng.integers(-2, 3, (4, 2_000)):
        row_stats = np.array([np.ones(2_000), gradients, np.ones(2_000)])
        assert (
            count_rounds(row_stats, split_cache)
            > count_rounds(row_stats, split_cache)
            == 1
        )


@pytest.fixture
def beyond_the_sample(spark, monkeypatch):
    """Simulate a large input with multiple partitions and a proposal sample smaller than the dataset."""
    monkeypatch.setattr("tillwise.models.model.fitting_partitions", lambda rows: 3)
    with session_settings(spark, {boosting.PROPOSAL_ROWS: "150"}):
        yield


def test_extra_trees_add_no_jobs_on_large_partitioned_input(
    spark, sample, beyond_the_sample
):
    training_set = TrainingSet(sample[0], CLASSIFICATION_CONTRACT)
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()

    def count_jobs(num_trees: int) -> int:
        before = scheduler.numTotalJobs()
        assert (
            len(
                training_set.fit(
                    replace(LEAFWISE_SETTINGS, trees=num_trees)
                ).estimator.nodes
            )
            == num_trees
        )
        return scheduler.numTotalJobs() - before

    assert count_jobs(12) == count_jobs(2)


@pytest.mark.parametrize(
    "owner, name, value, takes_passes",
    [
        (lockstep, "slots", lambda spark: 2, False),
        (lockstep, "slots", lambda spark: 0, True),
        (lockstep, "run", lambda *args: {}, True),
        (boosting, "_HELD_BYTES", 100, True),
    ],
    ids=["few cores", "no barrier stages", "folder out of reach", "too many rows"],
)
def test_trees_are_independent_of_cluster_capabilities(
    spark, sample, beyond_the_sample, monkeypatch, owner, name, value, takes_passes
):
    df, x, targets = sample
    passes = []
    original_grow = boosting._grow_from_all_rows
    monkeypatch.setattr(
        boosting,
        "_grow_from_all_rows",
        lambda *args: passes.append(1) or original_grow(*args),
    )
    monkeypatch.setattr(owner, name, value)
    expected = fit_trees_brute_force(x, targets["y"], LEAFWISE_SETTINGS, True)
    assert_rows_equal(
        TrainingSet(df, CLASSIFICATION_CONTRACT)
        .fit(LEAFWISE_SETTINGS)
        .tree_table(spark),
        expected,
        rel=1e-6,
    )
    assert bool(passes) == takes_passes


@pytest.mark.parametrize(
    "width, bin_count, count", [(5, 16, 1), (4, 32, 3), (2, 300, 1)]
)
def test_large_input_histograms_match_reference_with_one_scan_per_feature_pair(
    monkeypatch, width, bin_count, count
):
    rng = np.random.default_rng(3)
    num_rows = 3 * count * bin_count**2
    bins = rng.integers(0, bin_count, (width, num_rows), np.min_scalar_type(bin_count))
    row_stats = rng.integers(-9, 10, (3, num_rows)) / 4
    groups = rng.integers(1, count + 1, num_rows)
    expected = np.zeros((count, 3, width, bin_count))
    for stat_index, feature_index in np.ndindex(3, width):
        np.add.at(
            expected,
            (groups - 1, stat_index, feature_index, bins[feature_index]),
            row_stats[stat_index],
        )

    scans, original_bincount = [], np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *args: scans.append(1) or original_bincount(*args)
    )
    assert np.array_equal(
        growth.compute_histograms(bins, row_stats, bin_count, groups, count), expected
    )
    assert len(scans) == 3 * ((width + 1) // 2)


def test_single_stage_fits_match_job_per_pass_fits_with_and_without_subsampling(
    spark, sample, beyond_the_sample
):
    training_sets = [
        TrainingSet(sample[0], contract)
        for contract in (CLASSIFICATION_CONTRACT, REGRESSION_CONTRACT)
    ]
    requests = [
        (training_set, settings)
        for training_set in training_sets
        for settings in (LEAFWISE_SETTINGS, SUBSAMPLED_SETTINGS)
    ]
    actual = [model.estimator for model in TrainingSet.fit_together(requests)]
    with session_settings(spark, {boosting.PROPOSAL_ROWS: "0"}):
        assert actual == [
            model.estimator for model in TrainingSet.fit_together(requests)
        ]


def test_incremental_builder_searches_each_histogram_at_most_once(monkeypatch):
    rng = np.random.default_rng(4)
    searched = []
    original_best_splits = growth._best_splits
    bins = rng.integers(0, 12, (3, 2_000), np.uint8)
    row_stats = np.array([np.ones(2_000), rng.integers(-9, 10, 2_000), np.ones(2_000)])
    monkeypatch.setattr(
        growth,
        "_best_splits",
        lambda *args: searched.append(args[0]) or original_best_splits(*args),
    )
    builder = growth.IncrementalTreeBuilder(
        ModelSettings("boosted", leaves=31), np.ones(3, bool), {}
    )
    finished = False
    while not finished:
        histogram_request = builder.survey()
        groups = growth.assign_groups(histogram_request, bins) + 1
        tree, finished = builder.extend(
            growth.compute_histograms(
                bins, row_stats, 12, groups, len(histogram_request[1])
            )[1:]
        )
    assert len(tree) == 61 and len(
        {histogram.tobytes() for histogram in searched}
    ) == len(searched)


def test_concurrent_fits_each_needing_all_cores_avoid_job_per_pass_fallback(
    spark, sample, beyond_the_sample, monkeypatch
):
    df, x, targets = sample
    monkeypatch.setattr(
        "tillwise.models.model.fitting_partitions", lambda rows: lockstep.slots(spark)
    )
    monkeypatch.delattr(boosting, "_grow_from_all_rows")
    training_set = TrainingSet(df, CLASSIFICATION_CONTRACT)
    variants = [replace(LEAFWISE_SETTINGS, leaves=leaves) for leaves in (3, 4, 5, 6)]
    for settings, model in zip(
        variants,
        run_concurrently(
            spark, [partial(training_set.fit, variant) for variant in variants]
        ),
    ):
        expected = fit_trees_brute_force(x, targets["y"], settings, True)
        assert_rows_equal(model.tree_table(spark), expected, rel=1e-6)


def test_deduplicated_rows_are_still_sampled_individually(spark):
    columns = (
        "array(double(id % 5)) AS inputs",
        "double(id % 2) AS label",
        "xxhash64(id) AS lot",
    )
    df = spark.range(3_000, numPartitions=1).selectExpr(*columns)
    source = boosting._BlockSource(boosting.Examples(df, 3_000, 1), 32, drawn=True)
    (block,) = boosting._build_blocks([source], [df], [[np.arange(0.5, 4)]]).collect()
    fit_spec = boosting._FitSpec(0, 0, 1, boosting.Objective(), SUBSAMPLED_SETTINGS)
    rows = df.collect()
    per_row_block = {
        "lots": np.array([row.lot for row in rows]).view(np.uint64),
        "counts": np.ones(3_000, int),
    }
    expected = np.zeros((5, 2), int)
    for row, sampled_count in zip(rows, fit_spec.drawn(per_row_block, 0)):
        expected[int(row.inputs[0]), int(row.label)] += sampled_count
    assert block["counts"].tolist() == [300] * 10
    assert np.array_equal(
        fit_spec.drawn(block, 0), expected[block["bins"][0], block["labels"]]
    )


def test_trees_are_not_proposed_from_partial_sample(
    spark, sample, beyond_the_sample, monkeypatch
):
    df, x, targets = sample
    monkeypatch.delattr(boosting, "_propose")
    expected = fit_trees_brute_force(x, targets["y"], LEAFWISE_SETTINGS, True)
    assert_rows_equal(
        TrainingSet(df, CLASSIFICATION_CONTRACT)
        .fit(LEAFWISE_SETTINGS)
        .tree_table(spark),
        expected,
        rel=1e-6,
    )


def test_fits_that_jointly_exceed_memory_limit_run_in_separate_stages(
    spark, sample, beyond_the_sample, monkeypatch
):
    (df, x, targets), stages, original_run = sample, [], lockstep.run
    monkeypatch.setattr(lockstep, "slots", lambda spark: 2)
    monkeypatch.setattr(
        lockstep, "run", lambda *args: stages.append(1) or original_run(*args)
    )
    monkeypatch.setattr(boosting, "_HELD_BYTES", 25_000)
    monkeypatch.delattr(boosting, "_grow_from_all_rows")
    models = TrainingSet.fit_together(
        [
            (TrainingSet(df, c), LEAFWISE_SETTINGS)
            for c in (CLASSIFICATION_CONTRACT, REGRESSION_CONTRACT)
        ]
    )
    for contract, model in zip((CLASSIFICATION_CONTRACT, REGRESSION_CONTRACT), models):
        expected = fit_trees_brute_force(
            x, targets[contract.target], LEAFWISE_SETTINGS, contract.is_binary
        )
        assert_rows_equal(model.tree_table(spark), expected, rel=1e-6)
    assert len(stages) == 2
