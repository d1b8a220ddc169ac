"""Shared scratch folders come from the session's checkpoint setting."""

from __future__ import annotations

import pytest

from tallyframe import session as S


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, conf):
        self.master = master
        self._conf = _Conf(conf)
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, master, conf):
        self.sparkContext = _Context(master, conf)


def test_cluster_without_setting_refuses_local_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        S.checkpoint_root(_Session("yarn", {}))


def test_cluster_setting_is_used():
    fake = _Session("yarn", {"spark.checkpoint.dir": "hdfs://shared/ck"})
    assert S.checkpoint_root(fake) == "hdfs://shared/ck"
    assert S.scratch_path(fake, "job").startswith("hdfs://shared/ck/job-")


def test_local_session_gets_its_own_folder():
    fake = _Session("local[2]", {})
    assert S.checkpoint_root(fake).startswith("/")
