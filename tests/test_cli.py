import pytest

from forgelens.cli import main
from forgelens.sinks.store import TableStore
from tests.support.compare import collect_by_key
from tests.support.tables import commit, community


def test_list_prints_jobs_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"commit_table", "build_dashboard", "review_teams"} <= descriptions.keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_applies_options_and_writes_output(spark, tables, tmp_path):
    source = tables(
        **community(
            scmlog=[commit(1, author_date="2012-01-01"), commit(2, author_id=2)]
        )
    )
    main(
        [
            "run",
            "commit_persons",
            str(source),
            f"--output={tmp_path}",
            "--set=since=2015-01-01",
        ]
    )
    assert collect_by_key(
        TableStore(spark, tmp_path).read("commit_persons"), "uuid", "id"
    ) == {"p2": 0}


def test_unknown_option_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["run", "repo_table", "anywhere", "--set", "colour=red"])
    assert "colour" in capsys.readouterr().err
