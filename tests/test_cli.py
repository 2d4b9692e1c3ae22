import inspect

import pytest

from groundstop import cli
from groundstop.models.linear import ModelType, Solver
from tests.support import paths


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_help_lists_all_parameters(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    usage = capsys.readouterr().out.replace("-", "_")
    assert exc_info.value.code == 0
    assert all(
        name in usage
        for name in list(inspect.signature(cli.COMMANDS[command]).parameters)[1:]
    )


def test_options_are_parsed_as_parameter_types():
    parse_args = cli.build_parser().parse_args
    sweep_args = parse_args(
        "sweep in out --grid 0.1 10 --folds 3 --solver descent".split()
    )
    assert (sweep_args.grid, sweep_args.folds, sweep_args.solver) == (
        [0.1, 10.0],
        3,
        Solver.DESCENT,
    )
    cv_args = parse_args("cross-validate in --model-type LASSO_REG --seed -1".split())
    assert (cv_args.model_type, cv_args.seed, cv_args.iterations) == (
        ModelType.LASSO,
        -1,
        10_000,
    )
    build_args = parse_args(
        "build-dataset a b c --no-same-year --keep-unmatched".split()
    )
    assert (build_args.same_year, build_args.keep_unmatched, build_args.strict) == (
        False,
        True,
        False,
    )


def test_builds_and_cross_validates_dataset(spark, sample_folder, tmp_path, capsys):
    input_paths = paths(sample_folder, "departures", "weather_events")
    assert (
        cli.main(["build-dataset", *input_paths, f"{tmp_path}/set", "--show", "0"]) == 0
    )
    assert (
        cli.main(
            [
                "cross-validate",
                str(min(tmp_path.iterdir())),
                "--model-type",
                "RIDGE_REG",
                "--seed",
                "5",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count("RIDGE_REG") == 4


def test_user_error_is_reported_without_traceback(spark, tmp_path, capsys):
    assert cli.main(["explore", f"{tmp_path}/absent"]) == 1
    assert (
        f"groundstop: No data set found at {tmp_path}/absent\n"
        in capsys.readouterr().err
    )


def test_queries_are_listed_with_descriptions(capsys):
    assert cli.main(["queries"]) == 0
    assert (
        "weather_spells: The overlapping and touching events" in capsys.readouterr().out
    )
