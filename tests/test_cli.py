import json

import pytest

from tests.support import assert_matches_sql
from tillwise import cli
from tillwise.jobs.datasets import read_dataset
from tillwise.plans import retail_sql
from tillwise.sources.tables import table_path


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line: str) -> str:
        assert cli.main(command_line.split()) == 0
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    "command", [[], *([job.__name__.replace("_", "-")] for job in cli.JOBS)], ids=str
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: tillwise" in capsys.readouterr().out


def test_end_to_end_pipeline_from_ledger_to_scores(spark, run, data_root, folder):
    data_dir = f"{data_root}/sf0.001"
    ledger_path = table_path(data_dir, "invoice_lines")
    run(
        f"build-snapshots --ledger {ledger_path} --output {folder}/snapshots --start 2010-03-01 --end 2011-06-01"
    )
    run(
        f"prepare-dataset --snapshots {folder}/snapshots --output {folder}/datasets/churn"
        f" --split-store {folder}/splits --target churn_label_180d"
        " --train-end 2011-01-01 --validation-end 2011-04-01"
    )
    dataset = read_dataset(spark, f"{folder}/datasets/churn")
    assert_matches_sql(dataset.rows, data_dir, retail_sql.CHURN_DATASET)
    run(f"train-classifier --config churn_logistic --workspace {folder}")
    run(f"register-run --run {folder}/runs/churn/logistic --registry {folder}/registry")
    run(
        f"build-features --ledger {ledger_path} --output {folder}/features --day 2011-11-15"
    )
    report = run(
        f"batch-score --customers {folder}/features --output {folder}/scores --registry {folder}/registry"
    )
    assert json.loads(report) == {
        "path": f"{folder}/scores/v1",
        "model_version": "model_v1",
        "set_aside": 0,
    }
    assert "churn_score" in run(f"show --output {folder}/scores")


def test_options_accept_function_references_and_lists(run, data_root, folder):
    data_dir = f"{data_root}/sf0.001"
    labeller = "tillwise.operators.reviews:keyword_labeller"
    reviews_path = table_path(data_dir, "reviews")
    query = "tillwise.plans.retail:transaction_summary"
    run(
        f"label-reviews --reviews {reviews_path} --output {folder}/a --labeller {labeller}"
    )
    run(
        f"export-reviews --reviews {folder}/a --output {folder}/b --sentiments Negative Error"
    )
    stdout = run(f"show --output {folder}/b --rows 1000")
    assert "Negative" in stdout
    assert "Positive" not in stdout
    run(f"run-query --query {query} --data-dir {data_dir} --output {folder}/c")
    assert "kept_lines" in run(f"show --output {folder}/c")
    run(
        f"stream-latency-budget --requests {table_path(data_dir, 'score_requests')} --output {folder}/d"
    )
    assert "breached" in run(f"show --output {folder}/d")
    report = run(
        f"report-latency --requests {table_path(data_dir, 'score_requests')} --output {folder}/e"
    )
    assert "breached_hours" in report


def test_invalid_input_prints_error_and_returns_nonzero_exit_code(
    spark, data_root, folder, capsys
):
    wrong_table = table_path(f"{data_root}/sf0.001", "reviews")
    assert (
        cli.main(["add-ctr-cpc", "--report-lines", wrong_table, "--output", folder])
        == 1
    )
    assert "absent: clicks, impressions, cost" in capsys.readouterr().err
