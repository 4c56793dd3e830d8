import json
from collections import Counter
from dataclasses import asdict
from itertools import product
from pathlib import Path

from tillwise.jobs import training
from tillwise.jobs.datasets import CONTRACT_FILE
from tillwise.models import boosting, lockstep
from tillwise.models.contract import FeatureContract
from tillwise.models.model import TrainingSet
from tillwise.models.settings import ModelSettings
from tillwise.session import session_settings
from tillwise.sources.outputs import Output

TARGETS = {"churns": "int(a + id % 5 > 6)", "buys": "int(b + id % 4 > 8)"}
FAMILIES = {
    "leafwise": {"type": "boosted", "trees": 3, "leaves": 5},
    "shallow": {"type": "boosted", "trees": 4, "max_depth": 2, "row_fraction": 0.8},
}
REPORTS = {
    "predictions",
    "metrics",
    "baseline_metrics",
    "calibration",
    "curves",
    "deciles",
}


def test_compare_families_reuses_training_sets_and_trains_in_one_run(
    spark, folder, monkeypatch
):
    split_expr = (
        "element_at(array('train', 'validation', 'test'), int(id % 3 + 1)) AS split"
    )
    df = (
        spark.range(900)
        .selectExpr("id", "double(id % 7) AS a", "double(id % 11) AS b", split_expr)
        .coalesce(1)
    )
    standalone_training_sets = {}
    for target, label_expr in TARGETS.items():
        contract = FeatureContract(target, ("a", "b"), identifier_columns=("id",))
        with Output(spark, f"{folder}/{target}").publish() as dataset:
            splits_df = dataset.write(
                "sets", df.selectExpr("*", f"{label_expr} AS {target}")
            )
            dataset.file(CONTRACT_FILE).write_json(asdict(contract))
        standalone_training_sets[target] = TrainingSet(
            splits_df.filter("split = 'train'"), contract
        )
        for family, model_config in FAMILIES.items():
            config = {
                "dataset": target,
                "output": f"runs/{target}/{family}",
                "model": model_config,
            }
            Path(folder, f"{target}_{family}.json").write_text(json.dumps(config))

    call_counts = Counter()

    def count_calls(owner, name: str) -> None:
        original = getattr(owner, name)
        monkeypatch.setattr(
            owner, name, lambda *args: call_counts.update([name]) or original(*args)
        )

    for patch_target in (
        (TrainingSet, "__init__"),
        (boosting, "_thresholds"),
        (lockstep, "run"),
    ):
        count_calls(*patch_target)
    with session_settings(spark, {boosting.PROPOSAL_ROWS: "50"}):
        training.compare_families(
            spark, folder, [*TARGETS], [*FAMILIES], folder + "/{target}_{family}.json"
        )
    assert call_counts == {
        "__init__": len(TARGETS),
        "_thresholds": len(TARGETS),
        "run": 1,
    }

    for target, family in product(TARGETS, FAMILIES):
        run_dir = f"{folder}/runs/{target}/{family}"
        settings = ModelSettings.from_config(FAMILIES[family])
        assert training.load_model(spark, run_dir) == standalone_training_sets[
            target
        ].fit(settings)
        assert set(Output(spark, run_dir).open().tables) == REPORTS | {
            "feature_importance",
            "shapley_importance",
        }
