import os
import tempfile

import pytest

from pitwall.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("pitwall-tests", cores=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pitwall-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def workdir(tmp_path):
    return str(tmp_path)
