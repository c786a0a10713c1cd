from boxspark import cli


def test_options_match_job_parameters():
    parse = cli.build_parser().parse_args
    backfill_args = parse(
        "season_backfill tables --seasons 2001 2002 --last-round 9 --out x".split()
    )
    assert (backfill_args.seasons, backfill_args.last_round, backfill_args.out) == (
        [2001, 2002],
        9,
        "x",
    )
    scout_args = parse("scout_run tables --no-per-40".split())
    assert (scout_args.per_40, scout_args.game_logs) == (False, True)
    report_args = parse("league_team_report tables --leagues 7 --stored games".split())
    assert (report_args.leagues, report_args.stored, report_args.first_round) == (
        [7],
        "games",
        None,
    )


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.jobs())


def test_job_prints_and_saves_result(spark, small_tables, tmp_path, capsys):
    cli.main(
        ["dataset_preview", small_tables, "--rows", "1", "--save", f"{tmp_path}/result"]
    )
    assert "row_id" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1
