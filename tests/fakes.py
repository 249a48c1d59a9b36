"""Stand-ins for external store clients, made up for the tests."""

import glob
import json
import os
import time
import uuid


class FileHashClient:
    """A stand-in for a key-value store client, made up for the test: every
    ``hset`` call is a JSON file, reads merge them in write order."""

    def __init__(self, root):
        self.root = root

    def _calls(self):
        paths = sorted(glob.glob(os.path.join(self.root, "*.json")))
        return [json.load(open(p)) for p in paths]

    def hset(self, name, mapping):
        path = os.path.join(self.root, f"{time.time_ns()}-{uuid.uuid4().hex}.json")
        with open(path, "w") as f:
            json.dump({"name": name, "mapping": mapping}, f)

    def hgetall(self, name):
        merged = {}
        for call in self._calls():
            if call["name"] == name:
                merged.update(call["mapping"])
        return merged

    def hmget(self, name, fields):
        merged = self.hgetall(name)
        return [merged.get(f) for f in fields]


class FileSearchClient:
    """A stand-in for a search index client, made up for the test."""

    def __init__(self, root):
        self.root = root

    def bulk_index(self, index, docs):
        path = os.path.join(self.root, f"{uuid.uuid4().hex}.json")
        with open(path, "w") as f:
            json.dump({"index": index, "docs": docs}, f)

    def documents(self, index):
        out = {}
        for p in glob.glob(os.path.join(self.root, "*.json")):
            call = json.load(open(p))
            if call["index"] == index:
                out.update(dict(call["docs"]))
        return out
