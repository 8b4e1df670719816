"""scorewire: score JSON message tables and streams with saved MLlib pipelines on Spark.

A model package is a fitted ``PipelineModel`` saved beside a ``config.json`` sidecar that declares the
message contract (``input_schema``) and the label table (``output_labels``).  The library decodes each
message payload by that contract, routes rows with a null field to a reject output with a reason,
scores and labels the rest, and encodes predictions as JSON records.  The same DataFrame functions run
on static tables and on Structured Streaming micro-batches.

Modules:

* ``scorewire.functions``: column expressions: contract decoding, reject reasons, labels, JSON encoding.
* ``scorewire.operators``: DataFrame -> DataFrame steps: split, score, dedupe, lateness, sketches.
* ``scorewire.models``: package catalog (sidecar checks), package load/save, training jobs.
* ``scorewire.sources``: table readers and Kafka/file envelope adapters.
* ``scorewire.streaming``: the micro-batch router, sinks and stream runners.
* ``scorewire.plans``: ready-made jobs over the message archive, request drops and commit logs.
"""

__version__ = "0.1.0"
