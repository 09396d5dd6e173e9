import json
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from registerlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="registerlake-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def doc(**fields):
    """A company document as JSON text; keys with value ... are left out."""
    return json.dumps({k: v for k, v in fields.items() if v is not ...}, ensure_ascii=False)


def notice(shab_id, date, canton="ZH", message="Eintrag", mutations=None, **extra):
    n = {"shabId": shab_id, "shabDate": date, "registryOfficeCanton": canton, "message": message,
         "mutationTypes": mutations if mutations is not None else []}
    n.update(extra)
    return n


def bronze(spark, rows):
    """A delivery log from (content, 'YYYY-MM-DD HH:MM:SS') pairs."""
    import datetime as dt

    data = [(c, dt.datetime.fromisoformat(t)) for c, t in rows]
    return spark.createDataFrame(data, "content string, loaded_at timestamp")
