import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from forgelens.jobs import tables as jobs
from forgelens.sources import CatalogSource, FrameSource, MissingColumns
from forgelens.sources.crawlers import CrawlerSource
from forgelens.sources.schemas import declared_schema
from tests.support.compare import collect_by_key
from tests.support.tables import make_arrow_table, at, commit, community


def test_missing_column_fails_before_any_write(spark, tables, tmp_path):
    folder = tables(**community())
    pq.write_table(
        make_arrow_table("scmlog", [commit(1)]).drop_columns("rev"),
        folder / "scmlog.parquet",
    )
    with pytest.raises(MissingColumns, match="scmlog lacks the columns: rev"):
        jobs.commit_table(spark, folder, tmp_path)
    assert not list(tmp_path.iterdir())


def test_corrupt_project_table_is_not_treated_as_missing(spark, tables):
    folder = tables(**community())
    # Synthetic file, deliberately corrupt for this test.
    (folder / "project_repositories.parquet").write_text("not a Parquet file")
    with pytest.raises(Py4JJavaError):
        jobs.repo_table(spark, folder)


def test_catalog_tables_are_cast_to_declared_schema(spark):
    spark.sql("CREATE DATABASE crawl")
    spark.sql(
        "CREATE TABLE crawl.branches USING parquet AS SELECT 0 AS extra, 'dev' AS NAME, 1 AS id"
    )
    source = CatalogSource(spark, "crawl")
    assert source.table("branches").dtypes == [("id", "bigint"), ("name", "string")]
    assert source.optional_table("project_repositories") is None


def test_builds_commit_and_review_tables_from_normalized_crawler_databases(spark):
    def make_source(**queries: str) -> FrameSource:
        return FrameSource(
            spark, {name: spark.sql(sql) for name, sql in queries.items()}
        )

    day = "TIMESTAMP_NTZ '2015-10-05'"
    source = CrawlerSource(
        "Alpha",
        commits=make_source(
            scmlog=f"""SELECT 1 id, 'a' rev, 7 author_id, 1 repository_id, {day} author_date,
                       0 author_date_tz, {day} date, 3600 date_tz, 'Fix' message""",
            actions="SELECT 1 commit_id, 1 branch_id, 1 file_id, 'M' type",
            branches="SELECT 1 id, 'master' name",
            commits_lines="SELECT 1 commit_id, 2 added, 3 removed",
            repositories="SELECT 1 id, 'core' name, 'git/core' uri, 'git' type",
            people_uidentities="SELECT 7 people_id, 'ann' uuid",
            projects="SELECT 5 project_id, 'Kernel' id",
            project_repositories="""VALUES (5, 'scm', 'git/core'), (4, 'scm', 'git/core')
                                    AS t(project_id, data_source, repository_name)""",
        ),
        reviews=make_source(
            issues="""SELECT 1 id, '9' issue, 'Fix' summary, 7 submitted_by, 'NEW' status,
                      1 tracker_id""",
            issues_ext_gerrit="""SELECT 8 id, 1 issue_id, 'dev' branch, 'u' url, 'I1' change_id,
                                 'core' project""",
            changes=f"""SELECT 1 id, 1 issue_id, 'Upload' field, '1' old_value, '' new_value,
                        7 changed_by, {day} changed_on""",
            trackers=f"SELECT 1 id, {day} + INTERVAL 3 DAYS retrieved_on",
            people_uidentities="SELECT 7 people_id, 'bo' uuid",
        ),
        identities=make_source(
            uidentities="VALUES 'ann', 'bo' AS t(uuid)",
            profiles="SELECT 'ann' uuid, 'Ann' name, false is_bot",
            organizations="SELECT 3 id, 'Three' name",
            enrollments=f"""SELECT 'ann' uuid, 3 organization_id, {day} - INTERVAL 1 DAY `start`,
                            {day} + INTERVAL 1 DAY `end`""",
        ),
    )
    commits = collect_by_key(
        jobs.commit_table(spark, source),
        "author_name",
        "org_name",
        "project_name",
        "utc_commit",
    )
    assert commits == {"Ann": ("Three", "Kernel", at("2015-10-04 23:00"))}
    reviews = collect_by_key(
        jobs.review_table(spark, source), "uuid", "name", "githash", "timeopen"
    )
    assert reviews == {"bo": (None, "I1", 3)}


def write_dump(folder, *records: str, header: str | None = None) -> str:
    header = header or ",".join(declared_schema("scmlog").names)
    (folder / "part.csv").write_bytes(
        "".join(f"{line}\n" for line in (header, *records)).encode()
    )
    return str(folder)
