"""Job entry points. Each takes a SparkSession and the input directory, and returns a DataFrame.

Jobs that publish output also take ``out_dir``, the workspace shared by successive jobs. A job
expects its upstream dependencies there, such as the cleaned table or the serving model, and raises
a clear error if one is missing. Without ``out_dir`` a job is self-contained: it first builds its
dependencies in a scratch workspace, which is deleted when the application ends.
"""
