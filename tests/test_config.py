"""The shared work folder: taken from the session, or under the warehouse when unset."""

from stationpulse import config


class _Conf:
    def __init__(self, value=None):
        self.values = {"spark.sql.warehouse.dir": "hdfs://shared/warehouse", config.CHECKPOINT_DIR_KEY: value}

    def get(self, key, default=None):
        return self.values[key] or default


class _Context:
    def __init__(self):
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, d):
        self.dir = d


class _Session:
    def __init__(self, conf):
        self.conf, self.sparkContext = conf, _Context()


def test_uses_configured_location():
    s = _Session(_Conf("/shared/checkpoints"))
    p = config.work_dir(s, "jobs")
    assert p.startswith("/shared/checkpoints/jobs/") and s.sparkContext.dir == "/shared/checkpoints"


def test_warehouse_folder_when_unset():
    s = _Session(_Conf(None))
    a, b = config.work_dir(s, "x"), config.work_dir(s, "x")
    assert a != b and a.startswith("hdfs://shared/warehouse/_work/x/")
    assert s.sparkContext.dir == "hdfs://shared/warehouse/_work"
