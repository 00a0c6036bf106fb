"""A stand-in for a key-value client: each pipeline appends its commands to a file in a folder."""

import json
import os
import uuid


class FileKV:
    def __init__(self, folder):
        self.folder = folder
        os.makedirs(folder, exist_ok=True)
        self.name = os.path.join(folder, f"client-{uuid.uuid4().hex}.jsonl")

    def pipeline(self, transaction=False):
        return _Pipe(self.name)

    def close(self):
        pass


class _Pipe:
    def __init__(self, name):
        self.name, self.commands = name, []

    def set(self, key, value, ex=None):
        self.commands.append({"key": key, "value": value, "ex": ex})

    def execute(self):
        with open(self.name, "a") as f:
            for c in self.commands:
                f.write(json.dumps(c) + "\n")
        self.commands = []


def factory(folder):
    return lambda: FileKV(folder)


def read_all(folder):
    out, files = [], sorted(os.listdir(folder)) if os.path.isdir(folder) else []
    for name in files:
        with open(os.path.join(folder, name)) as f:
            out.extend(json.loads(line) for line in f)
    return out, len(files)
