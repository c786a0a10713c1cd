import numpy as np

from boxspark.ml import spectral
from boxspark.ml.blocks import BLOCK_ROWS


def test_assigns_rows_to_nearest_centres_in_blocks():
    points = np.arange(3000.0)[:, None]
    block_sizes = []
    centres = np.array([[0.0], [2999.0]])
    assignments = spectral._find_nearest_centres(
        points, lambda block: block_sizes.append(len(block)) or block, centres
    )
    assert assignments.tolist() == [0] * 1500 + [1] * 1500
    assert max(block_sizes) == BLOCK_ROWS
