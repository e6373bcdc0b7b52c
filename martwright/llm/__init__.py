"""Operators that turn a raw text corpus into training data for language models.

| Module | What it does |
|---|---|
| `fingerprints` | Bottom-k sketches for Jaccard similarity, containment and shingle cardinality |
| `near_duplicates` | Near-duplicate clustering with sketch-based candidates and exact verification |
| `quality`, `toxicity` | Sparse linear classifiers trained on labelled documents |
| `licenses` | Licence notice detection, with coverage and spans |
| `mixing` | Downsampling and upsampling sources to match target weights |
| `chat` | Chat template formatting with a loss mask |
| `packing` | Packing tokens into sequences of power-of-two lengths |
| `sharding` | Rebalancing Parquet shards with minimal data movement |
| `neighbours` | Nearest-neighbour search over int8-quantised tiles |

Nothing else in the library depends on this package.
"""
