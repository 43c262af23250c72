"""Where written tables go: the cluster's checkpoint folder, or a local one in local mode."""

import pytest

from snapledger.session import checkpoint_root, new_work_dir


class _Conf:
    def __init__(self, value=None):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path + "/generated"


class _Session:
    def __init__(self, master="local[2]", setting=None):
        self.conf = _Conf(setting)
        self.sparkContext = _Context(master)


def test_setting_is_used():
    s = _Session(setting="hdfs:///shared/ckpt/")
    assert checkpoint_root(s) == "hdfs:///shared/ckpt"
    a, b = new_work_dir(s, "x"), new_work_dir(s, "x")
    assert a.startswith("hdfs:///shared/ckpt/snapledger/x/") and a != b


def test_local_mode_without_setting_makes_one_folder():
    s = _Session()
    first = checkpoint_root(s)
    assert first.endswith("/generated") and checkpoint_root(s) == first


def test_cluster_without_setting_fails():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session(master="yarn"))
