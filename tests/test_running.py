"""Test the CLI, the job catalog and the shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import SparkSession

from lotwash import cli, workspace
from lotwash.catalog import JOBS
from tests import samples


def test_cli_runs_job_with_job_specific_options(
    spark, awkward_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    options = ["--column", "price", "--bound", "1e5", "--save", f"{tmp_path}/result"]
    cli.main(["filter_threshold", awkward_dir, *options])
    assert {
        row.price for row in spark.read.parquet(f"{tmp_path}/result").collect()
    } == {900000}
    cli.main(["table_shape", awkward_dir])
    assert "sample_submission" in capsys.readouterr().out


def test_import_tables_supports_custom_file_and_header_names(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    files = {
        "train.csv": "Make,model,year\nrvo,Come,2019\n,COMET,2021\nzzz,?,\n",
        "makes.json": '{"rvo": "Arvo"}',
        "types.json": '{"aliases": {"come": "Comet", "comet": "Comet"}}',
        "owners.json": '{"Comet": "Arvo"}',
    }
    input_dir = samples.write_files(tmp_path / "in", files)
    data_dir = str(tmp_path / "tables")
    header_args = "--header-names brand=Make reg_year=year"
    mapping_args = (
        "--mapping-files brands=makes.json models=types.json parents=owners.json"
    )
    cli.main(
        [
            "import_tables",
            input_dir,
            "--output-dir",
            data_dir,
            *f"{header_args} {mapping_args}".split(),
        ]
    )
    cleaned_df = JOBS["clean_listings"](spark, data_dir).orderBy("listing_id")
    assert cleaned_df.select("brand", "model", "reg_year").collect() == [
        ("Arvo", "Comet", 2019),
        ("Arvo", "Comet", 2021),
        (None, None, None),
    ]


def test_every_job_is_documented():
    usage = cli.build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, job in JOBS.items():
        assert job.__doc__ and name in usage and f"`{name}`" in readme


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = spark.range(5).selectExpr("repeat('é', 50) AS text")
    measured = workspace.measure(df, low="min(text)")
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert measured.n_rows == 5 and measured.n_bytes >= 500
    assert measured.metrics == {"low": "é" * 50}
    assert workspace.new_scratch_path(spark, "trial").startswith(checkpoint_dir)


def test_reconfigured_checkpoint_dir_is_used_for_later_checkpoints(spark, tmp_path):
    def set_checkpoint_dir(path: str) -> SparkSession:
        return SparkSession.builder.config("spark.checkpoint.dir", path).getOrCreate()

    original_dir = spark.conf.get("spark.checkpoint.dir")
    try:
        session = set_checkpoint_dir(tmp_path.as_uri())
        checkpointed_dfs = [workspace.checkpoint(session.range(3)) for _ in range(2)]
    finally:
        set_checkpoint_dir(original_dir)
    (checkpoint_subdir,) = tmp_path.iterdir()
    assert len(list(checkpoint_subdir.glob("rdd-*"))) == len(checkpointed_dfs)


def test_missing_checkpoint_dir_raises_on_cluster():
    mock_session = Mock()
    mock_session.conf.get.return_value = (
        mock_session.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_session)
