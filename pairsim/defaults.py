"""Column names and default settings shared across the pipeline."""

TEXT_COLUMNS = ("sentence_1", "sentence_2")
SPLITS = ("train", "dev", "test", "predict")
LABELLED_SPLITS = ("train", "dev", "test")

# Special tokens: start of sequence, padding, separator/end of sequence, and out-of-vocabulary.
CLS = "[CLS]"
PAD = "[PAD]"
SEP = "[SEP]"
UNK = "[UNK]"

BATCH_SIZE = 16
MAX_LENGTH = 160
MAX_SCORE = 5.0
SEED = 42
