"""Where jobs keep intermediate output."""

from types import SimpleNamespace

import pytest

from eventide.session import checkpoint_dir


def test_a_cluster_without_a_shared_folder_is_refused():
    unset = SimpleNamespace(get=lambda *_: None)
    context = SimpleNamespace(master="spark://host:7077", getConf=lambda: unset)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(SimpleNamespace(conf=unset, sparkContext=context))
