"""rhythmwin: Spark jobs that turn long annotated signal recordings into labelled,
leak-free window datasets and evaluate classifiers trained on them.

Every operator is a ``DataFrame -> DataFrame`` function (or a small job built
from them) so that the whole pipeline is one lazy Spark plan per stage:

* ``sources``    read the raw archive tables, parse headers, decode signal bytes,
                 persist stage tables and array-file chunks.
* ``functions``  column expressions (label parsing, record keys, argmax, ...).
* ``operators``  segments, window grids, majority labels, splits, checks,
                 evaluation metrics and training-log analytics.
* ``plans``      the end-to-end stages (index, splits, segments, manifest,
                 window dataset, training) and the reports built on them.
"""

from rhythmwin.settings import DatasetSettings, SplitSettings, TrainSettings

__all__ = ["DatasetSettings", "SplitSettings", "TrainSettings"]
