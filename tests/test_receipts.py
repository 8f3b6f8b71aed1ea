import pytest

from forgelens.jobs.indexes import upload_indexes
from forgelens.jobs.mirror import MirroredTarget
from forgelens.operators.frames import create_literal_df
from forgelens.sinks import outbox
from forgelens.sinks.bulk import DeliveryConfig, write_batches
from forgelens.sinks.receipts import UploadProgress, Upload
from forgelens.sinks.store import TableStore
from forgelens.workspace import intermediate_folder
from tests.support.compare import collect_by_key, row_counts
from tests.support.senders import make_responding_sender, received, replay_batches
from tests.support.shuffles import shuffles
from tests.support.tables import change, community, issue

# Synthetic value that looks like the start of another bulk action.
TRICKY_NAME = 'é \r\n{"index":{"_id":"9"}}'


def make_named_documents(spark, names: dict):
    schema = "repo_id long, repo_name string, project_id long, project_name string"
    return create_literal_df(
        spark, [(*entry, None, None) for entry in names.items()], schema
    )


def repos(spark, count: int) -> dict:
    return {
        "repo": make_named_documents(
            spark, dict.fromkeys(range(count), TRICKY_NAME)
        ).coalesce(1)
    }


def read_sent_ids(inbox) -> list[int]:
    actions = (line for batch in received(inbox) for line in batch if len(line) == 1)
    return sorted(
        int(metadata["_id"]) for action in actions for metadata in action.values()
    )


def test_each_run_sends_only_pending_actions(spark, tmp_path, tmp_path_factory):
    def run_upload(statuses: dict) -> tuple[UploadProgress, list[int]]:
        inboxes.append(inbox := tmp_path_factory.mktemp("inbox"))
        sender = make_responding_sender(
            inbox, lambda doc_id: statuses.get(int(doc_id), 201)
        )
        return Upload(spark, tmp_path).run(
            DeliveryConfig(sender, batch_size=3)
        ), read_sent_ids(inbox)

    upload, inboxes = Upload(spark, tmp_path), []
    deletes_df = create_literal_df(
        spark, [("repo", 20), ("repo", 21)], "doc_type string, doc_id long"
    )
    upload.begin(repos(spark, 7), "main", DeliveryConfig(batch_size=3), deletes_df)
    initial_statuses = {1: 400, 2: 429, 4: None, 20: 404, 21: 503}
    assert run_upload(initial_statuses) == (
        UploadProgress(1, accepted=3, refused=1, unsettled=5),
        [*range(7), 20, 21],
    )
    with pytest.raises(ValueError, match="unsettled"):
        upload.begin(repos(spark, 1), "main", DeliveryConfig())

    assert run_upload({5: 404}) == (
        UploadProgress(2, accepted=7, refused=2, unsettled=0),
        [2, 3, 4, 5, 21],
    )
    assert replay_batches(inboxes[1])["main", "repo", "2"]["repo_name"] == TRICKY_NAME
    assert run_upload({}) == (upload.progress(), [])

    assert collect_by_key(
        upload.outcomes().filter("doc_id < 5"), "doc_id", "first_answer", "attempts"
    ) == {
        "0": ("accepted", 1),
        "1": ("refused", 1),
        "2": ("busy", 2),
        "3": ("none", 2),
        "4": ("none", 2),
    }
    expected_rejections = {"1": ("bad_field", "see 1"), "5": ("404", None)}
    assert (
        collect_by_key(upload.quarantine(), "doc_id", "reason", "detail")
        == expected_rejections
    )


def test_interrupted_run_resumes_after_last_committed_step(
    spark, tmp_path, tmp_path_factory
):
    class InterruptedUpload(Upload):
        def _step(self, delivery: DeliveryConfig) -> None:
            super()._step(delivery)
            raise InterruptedError

    inbox = tmp_path_factory.mktemp("inbox")
    delivery = DeliveryConfig(
        make_responding_sender(inbox, lambda _: 200), batch_size=1, connections=1
    )
    interrupted_upload = InterruptedUpload(spark, tmp_path, batches_per_step=15)
    interrupted_upload.begin(repos(spark, 30), "main", delivery)
    with pytest.raises(InterruptedError):
        interrupted_upload.run(delivery)
    assert 0 < interrupted_upload.progress().accepted == len(read_sent_ids(inbox)) < 30
    assert Upload(spark, tmp_path).run(delivery) == UploadProgress(1, 30, 0, 0)
    assert read_sent_ids(inbox) == list(range(30))


@pytest.mark.parametrize(
    "response",
    ["<html>Bad gateway</html>", '{"items":[{"index":{"_id":"7","status":200}}]}'],
)
def test_malformed_or_mismatched_response_leaves_actions_pending(
    spark, tmp_path, response
):
    upload = Upload(spark, tmp_path)
    delivery = DeliveryConfig(lambda _: response)
    upload.begin(repos(spark, 2), "main", delivery)
    assert upload.run(delivery) == UploadProgress(1, 0, 0, 2)


def test_empty_upload_is_complete(spark, tmp_path):
    upload = Upload(spark, tmp_path)
    upload.begin(repos(spark, 0), "main", DeliveryConfig())
    assert upload.run(DeliveryConfig()).is_complete
    assert upload.outcomes().isEmpty()


@pytest.mark.parametrize("typed", [True, False])
def test_outbox_retains_pending_documents_and_records_rejections(
    spark, tmp_path, tmp_path_factory, typed
):
    def make_target(statuses: dict) -> MirroredTarget:
        inboxes.append(inbox := tmp_path_factory.mktemp("inbox"))
        sender = make_responding_sender(
            inbox, lambda doc_id: statuses.get(int(doc_id), 200)
        )
        return MirroredTarget(
            store, "a-b", delivery=DeliveryConfig(sender, 1, typed, receipts=True)
        )

    store, inboxes = TableStore(spark, tmp_path), []
    names = {1: "fine", 2: "busy", 3: "lost", 4: "bad", 5: "bad"}
    make_target({2: 429, 3: None, 4: 400, 5: 400}).load(
        {"repo": make_named_documents(spark, names)}
    )
    assert set(row_counts(outbox.get_pending_keys(store.snapshot()))) == {
        ("a-b", "repo", n) for n in (2, 3)
    }

    make_target({}).correct(
        "repo",
        make_named_documents(spark, {1: "fine", 2: "busy", 4: "mended", 5: "bad"}),
    )
    assert read_sent_ids(inboxes[1]) == [2, 3, 4]
    assert sorted(
        document["repo_id"] for document in replay_batches(inboxes[1]).values()
    ) == [2, 4]
    assert collect_by_key(outbox.refused(store.snapshot()), "doc_id", "reason") == {
        5: "bad_field"
    }
    assert make_target({}).publish({}).written == {}


def test_interrupted_upload_completes_before_newer_changes_are_sent(
    spark, tmp_path, tmp_path_factory, monkeypatch
):
    inbox = tmp_path_factory.mktemp("inbox")
    delivery = DeliveryConfig(
        make_responding_sender(inbox, lambda _: 200), receipts=True
    )
    target = MirroredTarget(TableStore(spark, tmp_path), "main", delivery=delivery)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Upload, "_step", lambda *_: 1 / 0)
        target.load({"repo": make_named_documents(spark, {1: "same", 2: "old"})})
    target.correct("repo", make_named_documents(spark, {1: "same", 2: "new"}))
    assert read_sent_ids(inbox) == [1, 2, 2]
    assert sorted(
        document["repo_name"] for document in replay_batches(inbox).values()
    ) == ["new", "same"]


def test_retried_upload_state_is_smaller_than_payload(
    spark, tmp_path, tmp_path_factory
):
    upload = Upload(spark, tmp_path)
    upload.begin(repos(spark, 3_000), "main", DeliveryConfig())
    for status in (429, 201):
        inbox = tmp_path_factory.mktemp("inbox")
        progress = upload.run(
            DeliveryConfig(
                make_responding_sender(inbox, lambda _, status=status: status)
            )
        )
    assert progress == UploadProgress(2, accepted=3_000, refused=0, unsettled=0)
    stored_bytes = sum(file.stat().st_size for file in tmp_path.glob("**/part-*"))
    assert stored_bytes * 2 < sum(file.stat().st_size for file in inbox.iterdir())


@pytest.mark.usefixtures("default_writers")
def test_multiple_document_types_are_batched_without_sorting(spark, tmp_path):
    actions_df = spark.range(100).selectExpr(
        "string(id) text", "concat('type', id % 4) doc_type"
    )
    with shuffles(spark) as metrics:
        write_batches(actions_df, f"{tmp_path}/batches", 2)
    assert metrics.memory == 0
    assert row_counts(spark.read.text(f"{tmp_path}/batches")) == row_counts(actions_df)


def test_upload_cleans_up_intermediate_tables(
    spark, tables, tmp_path_factory, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "80"})
    votes = [change(1, 1, "Verified", "1", "2015-01-02")]
    source = tables(**community(issues=[issue(1)], review_changes=votes))
    output_dir, inbox = map(tmp_path_factory.mktemp, ("upload", "inbox"))
    paths_before = intermediate_folder(spark).sizes("*").keys()
    delivery = DeliveryConfig(make_responding_sender(inbox, lambda _: 201))
    outcomes_df = upload_indexes(spark, source, str(output_dir), delivery=delivery)
    assert collect_by_key(outcomes_df, "doc_type", "outcome") == {
        "repo": "accepted",
        "review": "accepted",
    }
    assert intermediate_folder(spark).sizes("*").keys() == paths_before


@pytest.mark.usefixtures("default_writers")
def test_task_writes_receipts_without_buffering(spark, tmp_path, tmp_path_factory):
    upload = Upload(spark, tmp_path)
    inbox = tmp_path_factory.mktemp("inbox")
    upload.begin(repos(spark, 30), "main", DeliveryConfig())
    sender = make_responding_sender(
        inbox, lambda doc_id: (201, 400, 429)[int(doc_id) % 3]
    )
    with shuffles(spark) as metrics:
        progress = upload.run(DeliveryConfig(sender))
    assert progress == UploadProgress(1, accepted=10, refused=10, unsettled=10)
    assert metrics.memory == 0
