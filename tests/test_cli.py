import pytest

from tests.builders import column, step_log_entry
from tillhouse.cli import main
from tillhouse.plans.jobs import JOBS
from tillhouse.streaming.jobs import STREAM_JOBS
from tillhouse.streaming.steps import find_failed_or_unfinished_steps


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == 2 * (
        len(JOBS) + len(STREAM_JOBS)
    )


def test_lake_option_is_rejected_for_job_without_lake_output(lake, data_folder):
    with pytest.raises(SystemExit, match="stores nothing"):
        main(["job", "membership_terms", data_folder(), "--lake", lake.root])


def test_stream_processes_available_input_and_exits(lake, data_folder):
    main(
        [
            "stream",
            "step_monitor",
            data_folder(step_log=[step_log_entry("start")]),
            lake.root,
        ]
    )
    assert column(find_failed_or_unfinished_steps(lake), "unfinished") == [1]
