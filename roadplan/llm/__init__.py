"""Training-data preparation for language models: token counts, licence and
personal-data scans, url and quality filters, benchmark decontamination,
source mixing, toxicity scores, sharding and near-duplicate removal.

Each module holds one operator that takes and returns DataFrames; `jobs` applies
them to the tables of a data folder. Shared rules: a null text is an empty text,
columns the operator does not know pass through, and an input column that has
the name of an output column is replaced by it."""
