"""Jobs that prepare text corpora for training language models: duplicate removal at line,
document and near-document level, benchmark decontamination, quality and language models,
pseudonyms, secret scans, chat formatting and sequence packing."""
