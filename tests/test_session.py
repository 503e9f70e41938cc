"""The shared folder for written state: made for local sessions, required on clusters."""

import pytest

from quotewise.session import shared_folder


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master

    def getCheckpointDir(self):
        return None


class _Session:
    def __init__(self, master):
        self.sparkContext = _Context(master)
        self.conf = _Conf()


def test_cluster_session_without_checkpoint_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(_Session("spark://cluster:7077"))


def test_local_session_gets_a_checkpoint_folder(spark):
    folder = shared_folder(spark)
    assert folder
    assert spark.sparkContext.getCheckpointDir().rstrip("/") == folder
