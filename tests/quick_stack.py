"""A stacked ensemble of a few shallow trees for testing job persistence, resume and validation."""

from usagerank.learning.boosting import Boosting
from usagerank.learning.forest import RandomForest
from usagerank.learning.stacking import Stack

QUICK_STACK = Stack(
    base={
        "p_forest": RandomForest(trees=20, max_depth=3, min_leaf_rows=3),
        "p_boost": Boosting(trees=3, max_depth=2, min_leaf_rows=10, max_bins=16),
    },
    final_grid=(Boosting(trees=5, max_depth=3, min_leaf_rows=5),),
)
