import pytest

from pricesieve import ALL_TIME, Period, cli
from tests.comparing import collect_sorted_rows
from tests.made_up import at, make_daily_candles, make_catalog_rows, write_tables


def parse_command_line(command_line):
    return cli.build_parser().parse_args(command_line.split())


def test_options_match_job_parameters():
    options = parse_command_line(
        "research_screens data --period 30d/2021-06-01T05:00 --top-std 7 --currencies eur chf"
    )
    assert options.period == Period(at("2021-05-02T05:00"), at("2021-06-01T05:00"))
    assert (options.top_std, options.top_incr, options.currencies) == (
        7,
        10,
        ["eur", "chf"],
    )
    assert parse_command_line("price_history data --period /").period == ALL_TIME
    assert (
        parse_command_line(
            "split_by_date data --split-date none --test-share 0.5"
        ).split_date
        is None
    )


def test_reports_malformed_option(capsys):
    with pytest.raises(SystemExit):
        parse_command_line("price_history data --period yesterday")
    assert "--period" in capsys.readouterr().err


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.JOBS:
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])


def test_main_runs_job_and_prints_and_saves_result(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = write_tables(
        tmp_path / "data",
        instruments=make_catalog_rows("A"),
        candles=make_daily_candles("A", [1.0, 2.0]),
    )
    output_dir = tmp_path / "out"
    save_dir = tmp_path / "saved"
    cli.main(
        [
            "stock_report",
            data_dir,
            "--end",
            "2021-10-21T05:30",
            "--output",
            str(output_dir),
            "--save",
            str(save_dir),
        ]
    )
    assert "USD Max incr" in capsys.readouterr().out
    assert collect_sorted_rows(
        spark.read.parquet(str(save_dir)), "figi", "total_incr"
    ) == [("A", 2.0)]
    assert (output_dir / "reports" / "report=stock" / "period_to=2021-10-21").is_dir()
