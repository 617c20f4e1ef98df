"""sparkprep: dataset profiling and preparation as Spark DataFrame operators.

Four kinds of data are covered: a population table (profiles, imputation,
deduplication, outlier handling, correlation, binning, encoding), bearing
vibration recordings (signal features, spectra, signal-to-noise ratios), a
face-photo folder (labels parsed from names, brightness and contrast, quality
gates, samples for audits) and a mail word-count matrix (term statistics,
vocabulary overlap, TF-IDF and cosine search).

Operators are plain functions from DataFrames to DataFrames; jobs in
``sparkprep.plans`` bind them to the tables of a folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
