"""Key-value stores: the newest change of a field counts, whatever is sent again or late."""

import fcntl
import json
import os

from clickwise.sinks.kv import CHANGES, ChangeTable, ClientStore


class FileClient:
    """A stand-in for a server: one JSON file that a lock guards, so that tasks in any process share it."""

    def __init__(self, path):
        self.path = path

    def write_unless_newer(self, batch_id, hash_key, field, value, removed):
        with open(self.path, "r+", encoding="utf-8") as file:
            fcntl.flock(file, fcntl.LOCK_EX)
            stored = json.loads(file.read() or "{}")
            name = f"{hash_key}/{field}"
            if name not in stored or stored[name][0] <= batch_id:
                stored[name] = [batch_id, value, removed]
                file.seek(0)
                file.truncate()
                file.write(json.dumps(stored))

    def close(self):
        pass


def _batches(spark):
    rows = [
        [("h", "a", "1", False), ("h", "b", "1", False), ("s", "member", None, False), ("s", "guest", None, False)],
        [("h", "a", "2", False), ("h", "c", "2", False), ("s", "guest", None, True)],
        [("h", "b", None, True)],
    ]
    return [spark.createDataFrame(batch, CHANGES) for batch in rows]


EXPECTED = {("h", "a", "2"), ("h", "c", "2"), ("s", "member", None)}


def test_the_change_table_reads_the_newest_change_of_each_field(spark, tmp_path):
    store = ChangeTable(spark, str(tmp_path / "changes"))
    batches = _batches(spark)
    for batch_id in (0, 1, 2, 1, 0):  # the last two run again
        store.write(batches[batch_id], "totals", batch_id)
    assert {tuple(r) for r in store.read().collect()} == EXPECTED
    assert ChangeTable(spark, str(tmp_path / "changes")).read().count() == len(EXPECTED)


def test_a_task_of_an_old_batch_cannot_undo_a_newer_one(spark, tmp_path):
    path = str(tmp_path / "server.json")
    with open(path, "w", encoding="utf-8"):
        pass
    store = ClientStore(lambda: FileClient(path))
    batches = _batches(spark)
    for batch_id in (0, 1, 2, 1, 0):
        store.write(batches[batch_id], "totals", batch_id)
    with open(path, encoding="utf-8") as file:
        stored = {(*name.split("/"), value) for name, (_, value, removed) in json.load(file).items() if not removed}
    assert stored == EXPECTED
    assert os.path.getsize(path) > 0
