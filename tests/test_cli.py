"""End-to-end CLI test that runs each pipeline stage against a single data lake."""

from goalpost.cli import main
from tests import clean_delivery


def test_all_jobs_run_and_quality_gate_sets_exit_code(
    spark, lake, awkward, tmp_path, capsys, monkeypatch
):
    def run(job, *args, exit_code=0):
        assert main([job, lake.root, *map(str, args)]) == exit_code
        return capsys.readouterr().out.replace(" ", "")

    monkeypatch.setattr("goalpost.cli.get_session", lambda cores: spark)
    monkeypatch.setattr("logging.basicConfig", lambda **kwargs: None)
    source_dir = tmp_path / "delivery"
    late_dir = tmp_path / "late"
    topic_dir = tmp_path / "topic"
    clean_delivery.write(source_dir)
    (source_dir / "area_target.csv").rename(source_dir / "states.csv")
    late_dir.mkdir()
    header = "ano,id_municipio,serie,rede,taxa_alfabetizacao,media_portugues"
    (late_dir / "a.csv").write_text(f"{header}\n2026,1100015,2,3,70,750")

    assert "|area_target|81|" in run(
        "ingest", source_dir, "--source", "area_target", "states.csv"
    )
    assert "|entity_result|36|18|0|0|" in run("standardize")
    assert "|entity_integrated|12|0|8|" in run("integrate")
    assert "|entity_ceiling|ERROR|false|" in run(
        "check", "--entity-ceiling", 3, exit_code=1
    )
    assert "|target_vs_result|12|true|3|3|" in run("marts")
    assert "|gold|period_evolution|written|4|" in run(
        "batch", source_dir, "--single-line"
    )
    assert "|inserted|1|" in run("redeliver", late_dir)
    (late_dir / "b.csv").write_text(f"{header}\n2025,1100015,2,3,999,750")
    run("redeliver", late_dir, exit_code=1)
    assert "year=2025" in run("redeliver", late_dir, "--withhold") + run("superseded")
    run("sql", "SELECT * FROM area_result", "--store", "all_areas")
    assert lake.report("all_areas").read().count() == 243
    assert "|37|" in run("sql", "SELECT count(*) FROM entity_result")
    assert "|improved|" in run("report", "evolution_summary", "--exports", awkward)
    assert "|1100023|2024|2025|2|" in run("report", "below_target_streaks")
    assert "|gold|" in run("volume")

    run("publish", topic_dir)
    assert "|1|4|0|4|0|4|1|" in run(
        "consume", topic_dir, "--idle-seconds", 0.1, "--provisional"
    )
    assert "recovered" in run("recover")
    assert "batch=" in run("compact")
