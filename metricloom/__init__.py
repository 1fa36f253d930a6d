"""Export, publish, decode and analyse monitoring metrics with Spark.

``functions``  column expressions for sample values, timestamps, labels and JSON text
``sources``    input tables, output tables, CSV exports, topics and live servers
``operators``  reusable DataFrame transformations
``plans``      batch jobs that write output
``streaming``  Structured Streaming jobs
``reports``    read-only analyses of the fleet and of the pipeline itself
``models``     statistical and machine learning models
``queries``    all of the above, ready to run on a directory of input tables
``cli``        the command-line interface
``llm``        text preprocessing for language-model training; no other package depends on it
"""

__version__ = "0.1.0"
