import pytest

from tests.support import (
    assert_rows_equal,
    change,
    append_input_segment,
    epoch_ms,
    line,
    page,
    rule,
)
from tillflow.cli import main


def directory_args(wh):
    return ["--input", wh.input_dir, "--output", wh.output_dir, "--state", wh.state_dir]


def test_batch_accepts_location_overrides_and_settings(warehouse, tmp_path):
    wh = warehouse()
    override_dir = append_input_segment(
        tmp_path / "elsewhere", page_log=[page(1, 0, entry=True), page(2, 5)]
    )
    options = [
        "--location",
        "page_log",
        f"{override_dir}/page_log.parquet",
        "--bounce-timeout-ms",
        "5000",
        "--time-zone",
        "UTC",
    ]
    main(["batch", "bounces", "unique_visits", *directory_args(wh), *options])
    assert_rows_equal(wh.read("bounces").select("seq"), [(1,)])
    assert_rows_equal(wh.read("unique_visits").select("dt"), [("2024-02-29",)])


def test_stream_loads_settings_file_and_cli_args_take_precedence(warehouse, tmp_path):
    wh = warehouse()
    append_input_segment(
        wh.input_dir,
        db_changes=[change(seq, table, "c") for seq, table in enumerate("aabc")],
    )
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        f'input = "{wh.input_dir}"\noutput = "{wh.output_dir}"\ntables = ["a", "b"]\nafter_seq = 2\n'
    )
    main(
        [
            "stream",
            "ingest_changes",
            "--settings",
            str(settings_path),
            "--state",
            wh.state_dir,
            "--after-seq",
            "0",
            "--catch-up",
        ]
    )
    assert_rows_equal(wh.read("change_envelopes").select("seq"), [(1,), (2,)])


def test_advance_and_drain_flush_pending_rows(warehouse):
    wh = warehouse()
    append_input_segment(wh.input_dir, page_log=[page(1, 0, entry=True)])
    main(["advance", "bounces", "--state", wh.state_dir, "--to-ms", str(epoch_ms(60))])
    main(["stream", "bounces", *directory_args(wh), "--catch-up"])
    assert wh.read("bounces").count() == 1
    append_input_segment(wh.input_dir, page_log=[page(2, 70, entry=True)])
    main(["stream", "bounces", *directory_args(wh), "--drain"])
    assert wh.read("bounces").count() == 2


def test_capture_accepts_any_table_with_ddl_schema(spark, warehouse):
    wh = warehouse()
    append_input_segment(
        wh.input_dir,
        db_changes=[
            change(1, "shelf", "c", {"code": "7", "other": 1}),
            change(2, "t", "c"),
        ],
    )
    main(
        [
            "capture",
            "shelf",
            "code bigint",
            "--key",
            "code",
            *directory_args(wh),
            "--catch-up",
        ]
    )
    assert_rows_equal(spark.table("shelf"), [("change", 1, True, 7)])


def test_query_and_show_print_to_stdout(warehouse, capsys):
    wh = warehouse()
    append_input_segment(
        wh.input_dir,
        rule_changes=[rule(1, "a insert", "kafka", "a_facts", "id")],
        app_log=[line(1, "hello")],
    )
    main(["query", "current_rules", "--input", wh.input_dir])
    main(["show", "app_log", *directory_args(wh)])
    stdout = capsys.readouterr().out
    assert "a_facts" in stdout and "hello" in stdout


def test_query_applies_settings_and_writes_output(spark, warehouse):
    wh = warehouse()
    append_input_segment(wh.input_dir, page_log=[page(1, 0, entry=True)])
    main(["query", "device_retention", *directory_args(wh), "--time-zone", "UTC"])
    assert (
        spark.read.parquet(wh.location("device_retention")).first().cohort_dt
        == "2024-02-29"
    )


@pytest.mark.parametrize(
    "content, complaint",
    [
        ('input = "in"', "missing settings: output, state"),
        ('inptu = "in"', "unknown settings: inptu"),
        (
            'input = "a"\noutput = "b"\nstate = "c"\nwindow_ms = 0',
            "window_ms must be positive",
        ),
        (
            'input = "a"\noutput = "b"\nstate = "c"\nsnapshot_time = "2024-02-22"',
            "snapshot_time must be a local time",
        ),
        (
            'input = "a"\noutput = "b"\nstate = "c"\nlocations = {users = "d"}',
            "no data set named users",
        ),
    ],
)
def test_invalid_settings_are_rejected_at_startup(
    spark, tmp_path, capsys, content, complaint
):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(content)
    with pytest.raises(SystemExit):
        main(["stream", "allowlisted_events", "--settings", str(settings_path)])
    assert complaint in capsys.readouterr().err
