"""Names shared by every module: the measured features, the grade and upload headers."""

# The eleven lab measurements, in the order they appear in every table and vector.
FEATURES = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)

# The one feature stored as an integer; every other feature is a double.
INTEGER_FEATURES = ("total_sulfur_dioxide",)

# The sensory grade, used as the class index.
LABEL = "quality"

# Header names that uploaded delimited files must carry, in order, once double quotes
# are removed: the measurements spelled with spaces, then the grade.
UPLOAD_HEADER = (
    "fixed acidity",
    "volatile acidity",
    "citric acid",
    "residual sugar",
    "chlorides",
    "free sulfur dioxide",
    "total sulfur dioxide",
    "density",
    "pH",
    "sulphates",
    "alcohol",
    "quality",
)

# Columns of the sample tables that identify or describe a row but are never features.
SAMPLE_ID_COLUMNS = (
    "sample_id",
    "producer_id",
    "lot_code",
    "color",
    "measured_at",
    "loaded_at",
    "lab_note",
)

# The grade that the evaluation job leaves out, as the original evaluation did.
EXCLUDED_GRADE = 3

# Default elastic-net settings of the classifier.
MAX_ITER = 10
REG_PARAM = 0.3
ELASTIC_NET = 0.8
TOLERANCE = 1e-6
