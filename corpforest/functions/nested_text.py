"""Reading stored nested group texts back into nodes.

The stored text is a Python literal (``{'A': {'B': None}}``); reading it back
is a small helper that scans ids and braces and quotes ids back with
``ast.literal_eval`` (a safe literal reader, no code runs).  Everything around
it -- picking texts, joining descriptions, building lines -- stays in Spark.
"""

from __future__ import annotations

import ast
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NODE_SCHEMA = "root_id string, line_no long, company_id string, parent_id string, depth int, is_leaf boolean"
#: Nodes are handed back in pieces of so many, also those of one long text.
PIECE_NODES = 10_000


def _reader():
    """Build the helper; its parts are local so they ship by value to executors."""
    token = re.compile(r"""[{}]|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\"""", re.S)
    columns = [field.split()[0] for field in NODE_SCHEMA.split(", ")]
    piece_nodes = PIECE_NODES

    def nodes_of(text):
        """One scan over ids and braces, so trees may be of any depth."""
        above, node, lines = [], None, 0
        for match in token.finditer(text):
            found = match[0]
            if found == "{":
                above.append(node[2] if node else None)
                if node:
                    node[5] = False
            elif found == "}":
                above.pop()
            else:
                if node:
                    yield node
                lines += 1
                company = ast.literal_eval(found)
                node = [node[0] if node else company, lines, company, above[-1], len(above) - 1, True]
        if node:
            yield node

    def read(batches):
        piece = []
        for batch in batches:
            for text in batch.iloc[:, 0]:
                for node in nodes_of(text):
                    piece.append(node)
                    if len(piece) == piece_nodes:
                        yield pd.DataFrame(piece, columns=columns)
                        piece = []
        yield pd.DataFrame(piece, columns=columns)

    return read


def nested_text_nodes(texts: DataFrame) -> DataFrame:
    """Nodes of each nested text (the only column): root_id, line_no in text order, company_id, parent_id, depth, is_leaf."""
    return texts.where(F.col(texts.columns[0]).isNotNull()).mapInPandas(_reader(), NODE_SCHEMA)
