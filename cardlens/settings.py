"""Named constants of the catalog jobs.

The values that define the price model's behaviour live here, in one place, so a job
can be re-aimed at another catalog by changing a preset rather than code.
"""

# The five mana colours, in the order the colour flags are laid out.
MANA_COLORS = ("W", "U", "B", "R", "G")

# Top-K vocabulary sizes of the feature stages: keywords and type-line tokens.
KEYWORD_TOP_K = 50
TYPE_TOKEN_TOP_K = 120

# Minimum number of occurrences for a word to count as supported.
MIN_SUPPORT = 50

# Seeded hash split: '<seed>:<id>' is hashed; a bucket at or above the cut is held out.
SPLIT_SEED = 84
HELD_OUT_FROM = 0.8

# Random forest settings of the price model; everything else keeps Spark's defaults.
FOREST_TREES = 100
FOREST_DEPTH = 10
FOREST_SEED = 42

# Salt of the repeatable residual sample and its size.
RESIDUAL_SAMPLE_SALT = "sample"
RESIDUAL_SAMPLE_SIZE = 20
