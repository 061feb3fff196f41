"""Where jobs keep lineage cuts and outputs: the session's shared checkpoint folder."""

from __future__ import annotations

import pytest

from wxforge.session import shared_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path + "/context-folder"


class _Session:
    """A stand-in exposing only what the folder lookup reads."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_named_folder_is_used():
    s = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs:///shared/ck/"})
    assert shared_root(s) == "hdfs:///shared/ck"


def test_cluster_without_folder_refuses():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(_Session("yarn"))


def test_local_session_gets_one_folder_and_keeps_it():
    s = _Session("local[2]")
    first = shared_root(s)
    assert first.endswith("/context-folder")
    assert shared_root(s) == first
