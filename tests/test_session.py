"""Where intermediate tables go."""

from types import SimpleNamespace

import pytest

from mixspark.session import ensure_checkpoint_dir


def _session(master, folder=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default: folder, set=lambda name, value: None), sparkContext=context)


def test_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(_session("spark://host:7077"))
    assert ensure_checkpoint_dir(_session("spark://host:7077", "/shared")) == "/shared"
    assert ensure_checkpoint_dir(_session("local[2]"))
