"""Tests for the sync guard that rejects crawls exceeding the data loss threshold."""

import pytest
from forgelens.jobs.sync import sync_commits
from tests.support.tables import community


def test_rejects_out_of_range_max_loss(spark, tables, tmp_path):
    with pytest.raises(ValueError, match="max_loss"):
        sync_commits(spark, tables(**community()), tmp_path, max_loss=25)
