import pytest

from quarry import session


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master):
        self.master = master
        self.checkpoint_dir = None

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    """A stand-in exposing only what the scratch-folder helpers read."""

    def __init__(self, master, values=()):
        self.conf = _Conf(values)
        self.sparkContext = _Context(master)


def test_shared_folder_from_the_setting():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/ck/"})
    assert session.checkpoint_root(s) == "hdfs://nn/shared/ck"
    path = session.scratch_path(s, "report")
    assert path.startswith("hdfs://nn/shared/ck/quarry/report-")
    assert path != session.scratch_path(s, "report")


def test_local_mode_gets_a_private_folder():
    s = _Session("local[2]")
    root = session.checkpoint_root(s)
    assert root and s.conf.get("spark.checkpoint.dir") == root


def test_cluster_without_a_shared_folder_refuses():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_root(_Session("spark://master:7077"))
