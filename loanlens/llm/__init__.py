"""Preparation of text corpora for language-model training.

Each module holds one operator on Spark DataFrames:

* :mod:`mixing` - draw documents of several sources up to target weights
* :mod:`packing` - tokenize and pack documents into fixed-length sequences
* :mod:`sharding` - spread rows over shards on a bounded-load hash ring
* :mod:`simhash` - near-duplicate groups by SimHash and vantage-point trees
* :mod:`suffixes` - remove byte passages that occur earlier in the corpus
* :mod:`quality_model` - a learned quality score with calibrated probabilities
* :mod:`quality_rules` - line rules that clean and reject documents
* :mod:`html_text` - main text of web pages by composite text density
* :mod:`embeddings` - near-duplicate vectors by small-world graphs
* :mod:`url_filter` - exact allow and block lists held in Bloom filter cascades
* :mod:`filter_audit` - what filters remove after each other, in every order
* :mod:`source_divergence` - how differently the sources of a language use words
* :mod:`exact_index` - exact duplicates by an index that texts can join and leave

:mod:`jobs` runs each operator on the delivered tables. Nothing outside this
package imports it.
"""
