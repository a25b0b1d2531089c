"""Fixed schemas of the input tables and shared constants.

Every reader applies one of these schemas instead of inferring types, so ids such as
``007`` stay strings and columns bind by name.
"""

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PASSAGES = _struct(
    ("discourse_id", S), ("essay_id", S), ("seq", I), ("discourse_text", S),
    ("discourse_type", S), ("discourse_effectiveness", S), ("split", S),
)
ESSAY_FILES = _struct(("file_name", S), ("essay_text", S), ("modified_at", TS))
UPLOAD_FILES = _struct(("upload_id", S), ("file_name", S), ("uploaded_at", TS), ("content", S))
SUBMISSION_LOG = _struct(("request_id", S), ("received_at", TS), ("body", S))
FOLD_PREDICTIONS = _struct(
    ("run_id", S), ("model_id", S), ("fold", I), ("discourse_id", S), ("essay_id", S),
    ("seq", I), ("input_sha", S), ("Ineffective", D), ("Adequate", D), ("Effective", D),
    ("scored_at", TS),
)
SCORE_MODELS = _struct(
    ("model_id", S), ("fold", I), ("base_encoder", S), ("max_length", I), ("batch_size", I),
    ("checkpoint", S), ("created_at", TS),
)
MODEL_FILES = _struct(("path", S), ("content", T.BinaryType()))

# Answers to typed-essay requests as a stream stores them.
ANSWERS = _struct(
    ("batch_id", T.LongType()), ("request_id", S), ("received_at", TS), ("reason", S), ("essay_id", S), ("seq", I), ("discourse_id", S),
    ("discourse_text", S), ("discourse_type", S), ("Ineffective", D), ("Adequate", D), ("Effective", D),
)

TABLES = {
    "passages": PASSAGES,
    "essay_files": ESSAY_FILES,
    "upload_files": UPLOAD_FILES,
    "submission_log": SUBMISSION_LOG,
    "fold_predictions": FOLD_PREDICTIONS,
    "score_models": SCORE_MODELS,
    "model_files": MODEL_FILES,
}

# The seven valid discourse types, compared exactly (case and white space matter).
VALID_TYPES = ("Lead", "Position", "Claim", "Evidence", "Concluding Statement", "Counterclaim", "Rebuttal")

# The four columns every discourse table must carry, in their canonical order.
REQUIRED_COLUMNS = ("discourse_id", "essay_id", "discourse_text", "discourse_type")

# Class names by index of the model's output vector.
MODEL_CLASSES = ("Adequate", "Effective", "Ineffective")

# Class columns in the order result files list them.
RESULT_CLASSES = ("Ineffective", "Adequate", "Effective")

# Labels a training row may carry.
LABELS = ("Ineffective", "Adequate", "Effective")

# Separator token placed between the passage and its essay in the model input.
SEP_TOKEN = "[SEP]"

# Longest model input in tokens, special tokens included.
MAX_LENGTH = 512

# Largest number of distinct essays one web upload may name.
ESSAY_LIMIT = 20

PREDICTION_KEY = ("essay_id", "seq", "discourse_id")
