"""The pipeline's jobs. Each job takes a Spark session and the folder holding the source
tables (plus optional parameters) and returns its result as a DataFrame. Jobs that write
tables do so in a :class:`~txnrisk.sources.lakehouse.Lakehouse`, by default a new one
under the cluster's shared checkpoint folder."""
