"""DataFrame transformations shared by the batch jobs, streaming queries and reports."""
