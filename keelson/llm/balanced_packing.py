"""Packing of documents into sequences that cost about the same to train on.

Attention makes a piece of n ids cost ``LINEAR * n + QUADRATIC * n * n``, so
sequences of equal length differ in cost with the pieces in them. The costliest
piece goes first, each into the cheapest sequence that has room left; what does
not fit there is cut off and waits for its turn among the smaller pieces. There
are no more sequences than the ids need, so next to nothing is padding.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from keelson.llm.packing import CAPACITY, Piece, pack_documents, write_and_list
from keelson.sources.tables import load_table

#: Cost of an id by itself, and of an id attending to another. They are equal for
#: pieces of 6,144 ids, as in a network whose layers are 1,024 wide.
LINEAR, QUADRATIC = 6144, 1


def cost(length: int) -> int:
    return LINEAR * length + QUADRATIC * length * length


def balance_window(documents: list[np.ndarray], capacity: int) -> list[list[Piece]]:
    """Deal the ids of all documents out to sequences of about equal cost."""
    pieces = [(-min(capacity, len(ids) - start), document, start)
              for document, ids in enumerate(documents) for start in range(0, len(ids), capacity)]
    heapq.heapify(pieces)
    n_sequences = -(-sum(map(len, documents)) // capacity)
    sequences: list[list[Piece]] = [[] for _ in range(n_sequences)]
    cheapest = [(0, number, capacity) for number in range(n_sequences)]
    while pieces:
        length, document, start = heapq.heappop(pieces)
        spent, number, free = heapq.heappop(cheapest)
        taken = min(-length, free)
        sequences[number].append((document, start, taken))
        if taken < free:
            heapq.heappush(cheapest, (spent + cost(taken), number, free - taken))
        if taken < -length:
            heapq.heappush(pieces, (length + taken, document, start + taken))
    return sequences


def pack_balanced(documents: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY,
                  end_id: int = 0) -> DataFrame:
    """Pack the ``text`` of all documents into sequences of about equal cost.

    Rows and their treatment are those of ``pack_documents``.
    """
    return pack_documents(documents, tokenizer_file, capacity, end_id, arrange=balance_window)


def balanced_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents by cost, and report where each piece lies."""
    return write_and_list(pack_balanced(load_table(spark, data_dir, "documents")))
