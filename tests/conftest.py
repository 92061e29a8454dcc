import os
import tempfile

import pytest

from contactflow.session import local_session


# The key that the sample requests were signed with.
os.environ.setdefault("CONTACTFLOW_WEBHOOK_KEY", "clave-webhook-de-pruebas")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session("local[4]", 4, checkpoint_dir=f"{work}/shared")
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
