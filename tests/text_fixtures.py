"""Small invented text inputs for the two jobs, and readers of their output."""

from __future__ import annotations

import os
from pathlib import Path

PRODUCTS = ["1 kettle 40", "2 lamp 25", "2 lantern 20", "7 mug 6", "10 rug 90", "11 vase 15"]
ORDERS = [
    "101 20200401 1 2",
    "102 20200401 10 1",
    "103 20200402 2 3",
    "104 20200402 5 4",
    "105 20200403 007 6",
    "-1 20200403 1 9",
    "101 20200401 1 2",
]

# The left job's output for the files above, in written order.
LEFT_OUTPUT = [
    "101 20200401 1 kettle 40 2",
    "101 20200401 1 kettle 40 2",
    "103 20200402 2 lamp 25 3",
    "104 20200402 5 NULL NULL 4",
    "105 20200403 7 mug 6 6",
    "102 20200401 10 rug 90 1",
]

# The inner job's output for the files above, in written order.
INNER_OUTPUT = [
    "-1\t20200403 1 kettle 40 9",
    "101\t20200401 1 kettle 40 2",
    "101\t20200401 1 kettle 40 2",
    "102\t20200401 10 rug 90 1",
    "103\t20200402 2 lamp 25 3",
    "103\t20200402 2 lantern 20 3",
]


def write_lines(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


def make_input(root: str, extra: dict[str, list[str]] | None = None, sub: str = "in") -> str:
    """Write product.txt and order.txt (plus ``extra`` lines per file) under ``root/sub``."""
    folder = os.path.join(root, sub)
    files = {"product.txt": list(PRODUCTS), "order.txt": list(ORDERS)}
    for name, lines in (extra or {}).items():
        files.setdefault(name, []).extend(lines)
    for name, lines in files.items():
        write_lines(folder, name, lines)
    return folder


def read_output(folder: str) -> list[str]:
    """All lines of a written text folder, part files in name order."""
    out = []
    for part in sorted(Path(folder).glob("part-*")):
        out.extend(part.read_text(encoding="utf-8").split("\n")[:-1])
    return out
