"""Operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames:

* ``language_model`` -- gated recurrent language model: complete-document log-likelihoods.
* ``quality_rules`` -- text rules whose cutoffs keep the false-rejection risk under a bound.
* ``packing`` -- packs tokenised documents into sequences of a fixed length.
* ``credentials`` -- finds credentials by pattern and by character Markov models.
* ``main_text`` -- extracts the article from web pages with a block classifier.
* ``mixing`` -- chooses documents so that sources meet target sizes.
* ``url_filter`` -- rules and a word model for hosts and paths.
* ``vector_index`` -- near-duplicate vectors through an inverted multi-index.
* ``site_quality`` -- document quality combined with the quality of its site.
* ``ngram_join`` -- groups of documents that share most of their word n-grams.
* ``source_divergence`` -- how far the sources of a language differ in their words.
* ``periodic_runs`` -- finds and collapses passages that repeat many times in a row.
* ``token_files`` -- token ids in compressed files that can be read from any block.

``text``, ``components`` and ``ranks`` are shared helpers; ``reports`` applies
each operator to the tables of a data folder.
"""
