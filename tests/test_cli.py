"""Tests for the CLI and deployment configuration."""

from datetime import timedelta
from pathlib import Path
from uuid import uuid4

import pytest

from tests.comparison import to_multiset
from tests.samples import utc
from trendloom import cli
from trendloom.deployment import Deployment, DeploymentError
from trendloom.functions.scores import TrendWeights
from trendloom.plans import bronze, gold, reports
from trendloom.plans.pipeline import PipelineSettings
from trendloom.registry import all_jobs
from trendloom.sources.tables import ReplaceTable


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def write_deployment_file(base_dir: Path, sections: str = "") -> Path:
    path = base_dir / "deployment.toml"
    path.write_text(
        f'[warehouse]\nroot = "{base_dir}/warehouse"\ndatabase = "test_{uuid4().hex}"\n{sections}'
    )
    return path


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    assert [
        line.split()[0] for line in capsys.readouterr().out.splitlines()[::2]
    ] == list(all_jobs())


def test_run_applies_settings_and_writes_tables_and_output(
    spark, awkward_dir, tmp_path
):
    path_args = [
        "--data",
        awkward_dir,
        "--deployment",
        str(write_deployment_file(tmp_path)),
        "--output",
        f"{tmp_path}/result",
    ]
    setting_args = ["--set", "as_of=2024-02-01T00:00:00", "--set", "weights={reach=0}"]
    cli.main(["run", "gold_trending_videos", *path_args, *setting_args])
    expected_df = gold.gold_trending_videos(
        spark, awkward_dir, as_of=utc(2024, 2, 1), weights=TrendWeights(reach=0)
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/result")) == to_multiset(
        expected_df
    )
    assert any((tmp_path / "warehouse" / gold.TRENDING_TABLE).rglob("*.parquet"))


def test_superseded_lists_replaced_table_version(spark, tmp_path, capsys):
    path = write_deployment_file(tmp_path)
    table = ReplaceTable(Deployment.load(spark, path).warehouse, "numbers")
    table.replace(table.replace(spark.range(1)))
    cli.main(["superseded", str(path)])
    assert capsys.readouterr().out.splitlines() == table.versions()[:1]


def test_run_rejects_unknown_setting(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "keyword_frequency", "--data", awkward_dir, "--set", "colour=1"]
        )
    assert "has no setting colour" in capsys.readouterr().err


def test_pipeline_populates_warehouse_and_prints_totals(awkward_dir, tmp_path, capsys):
    sections = f'[topic]\nfolder = "{awkward_dir}/topic_messages.parquet"\n[vocabulary]\nfolder = "{awkward_dir}"'
    cli.main(["pipeline", str(write_deployment_file(tmp_path, sections))])
    assert " 600|" in capsys.readouterr().out
    assert any((tmp_path / "warehouse" / gold.HASHTAG_TABLE).rglob("*.parquet"))


def test_maintenance_and_report_commands_run_without_input_tables(
    spark, awkward_dir, tmp_path
):
    topic = f'[topic]\nfolder = "{awkward_dir}/topic_messages.parquet"\n'
    path = str(
        write_deployment_file(
            tmp_path,
            f'{topic}[vocabulary]\nfolder = "{awkward_dir}"\nsentence_model = true',
        )
    )
    for command in (
        ["pipeline", path],
        ["widen", path, "extra:string:extra.a"],
        ["recover", path],
        ["reports", path],
    ):
        cli.main(command)
    cli.main(
        [
            "run",
            "top_trending_videos",
            "--deployment",
            path,
            "--output",
            f"{tmp_path}/chart",
        ]
    )
    warehouse = Deployment.load(spark, Path(path)).warehouse
    assert (
        spark.read.parquet(f"{tmp_path}/chart").count()
        == warehouse.read(reports.TRENDING_REPORT).count()
        == 20
    )
    assert "extra" in warehouse.read(bronze.BRONZE_TABLE).columns
    assert (
        not warehouse.read(gold.HASHTAG_TABLE).filter("hashtag = '#review'").isEmpty()
    )


def test_example_config_matches_defaults(spark, tmp_path, monkeypatch):
    # Dummy password, used only in this test.
    monkeypatch.setenv("TOPIC_PASSWORD", "made-up")
    example = (Path(__file__).parents[1] / "deployment.example.toml").read_text()
    path = tmp_path / "deployment.toml"
    path.write_text(example.replace("hdfs://", str(tmp_path)))
    deployment = Deployment.load(spark, path)
    assert deployment.settings == PipelineSettings()
    assert (
        'password="made-up"'
        in deployment.topic.read_options()["kafka.sasl.jaas.config"]
    )


def test_late_upload_filter_can_be_disabled(spark, tmp_path):
    path = write_deployment_file(
        tmp_path, "[pipeline]\ndrop_late_uploads = false\nretry_delay_minutes = 0"
    )
    assert Deployment.load(spark, path).settings == PipelineSettings(
        late_after=None, retry_delay=timedelta(0)
    )


@pytest.mark.parametrize(
    "sections",
    ["[pipelin]", "[pipeline]\nretrys = 1", '[topic]\nname = "x"', "[vocabulary]"],
)
def test_invalid_config_raises_deployment_error(spark, tmp_path, sections):
    with pytest.raises(DeploymentError):
        Deployment.load(spark, write_deployment_file(tmp_path, sections))
