from forgelens.functions.text import TextCollation
from forgelens.operators.frames import create_literal_df
from forgelens.plans.commits import commit_star, wide_commits
from forgelens.plans.reviews import complete_events, reviews
from forgelens.sources import open_source
from tests.support.compare import collect_by_key
from tests.support.tables import at, change, commit, community, issue


def test_loose_collation_ignores_only_case_and_trailing_spaces(spark):
    texts = ["Été", "ÉTÉ  ", "ete", " été", "été\t", "été ", None]
    df = create_literal_df(spark, [[text] for text in texts], "text string")
    matches_df = df.select(
        "text",
        *(
            collation.is_any("text", "Été").alias(collation)
            for collation in TextCollation
        )
    )
    assert collect_by_key(matches_df.filter("loose"), "text", "exact") == {
        "Été": True,
        "ÉTÉ  ": False,
    }


def test_loose_collation_matches_branches_hashes_and_projects_and_preserves_text(
    spark, tables
):
    rows = community(
        scmlog=[commit(1, rev="AB "), commit(2, rev="ab")],
        actions=[
            {"commit_id": n, "branch_id": branch}
            for n, branch in [(1, 2), (1, 3), (2, 1)]
        ],
        branches=[
            {"id": n, "name": name}
            for n, name in enumerate(["master", "Master", "Dev"], 1)
        ],
        repositories=[
            {"id": 1, "uri": "git/Core", "type": "Git", "community": "Alpha"}
        ],
        project_repositories=[{"project_id": 4, "repository_name": "git/core "}],
    )
    exact_source = open_source(spark, tables(**rows))
    loose_source = exact_source.comparing("loose")
    columns = ("id", "hash", "branch_name")
    assert collect_by_key(wide_commits(loose_source), *columns, "project_id") == {
        1: ("AB ", "Master", 4)
    }
    assert collect_by_key(commit_star(loose_source).commits, *columns) == {
        1: ("AB ", "Master")
    }
    assert collect_by_key(wide_commits(exact_source), *columns, "project_id") == {
        2: ("ab", "master", 0)
    }


def test_loose_collation_opens_and_closes_reviews_but_joins_events_on_exact_number(
    spark, tables
):
    changes = [
        change(1, 1, "upload", "", "2015-01-01", old_value="A"),
        change(2, 1, "Status", "merged ", "2015-01-03", old_value="a "),
        change(3, 1, "topic", "x", "2015-01-02", old_value=" "),
        change(4, 2, "topic", "x", "2015-01-02"),
    ]
    rows = community(
        issues=[issue(1, issue="r7"), issue(2, issue="R7")], review_changes=changes
    )
    loose_source = open_source(spark, tables(**rows)).comparing(TextCollation.LOOSE)
    reviews_df = reviews(loose_source)
    assert collect_by_key(reviews_df, "review", "closed", "patchsets") == {
        "r7": (at("2015-01-03"), 1)
    }
    assert collect_by_key(complete_events(loose_source, reviews_df), "id", "tag") == {
        2: "merged ",
        3: "x",
    }
