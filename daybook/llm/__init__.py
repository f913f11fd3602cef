"""Operators that turn a text corpus into training data for language models.

| Module               | What it does                                                        |
|----------------------|---------------------------------------------------------------------|
| `quality_rules`      | Applies quality thresholds with a guaranteed false rejection rate   |
| `quality_classifier` | Scores quality with an interpretable, table-based additive model    |
| `simhash`            | Groups near-duplicate documents                                     |
| `embedding_dedup`    | Groups near-duplicate vectors using exact search                    |
| `substring_dedup`    | Removes passages duplicated across documents                        |
| `secret_scan`        | Finds and redacts credentials, scanning each distinct text once     |
| `bpe`                | Encodes and decodes byte-pair tokens                                |
| `token_counts`       | Updates token counts incrementally as documents change              |
| `chat_format`        | Renders conversations with a loss mask, and parses them back        |
| `packing`            | Packs token chunks into sequences with little padding               |

`queries` applies each of them to a folder of tables. Nothing else in Daybook depends on them.
"""

from daybook.runtime import pickle_module_by_value

pickle_module_by_value(__name__)
