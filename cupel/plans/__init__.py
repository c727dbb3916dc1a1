"""Predefined queries over a data directory, each a function of `(spark, data_dir)` that returns a DataFrame.

Plans only wire tables to the library's stages, jobs and reports. Plans that write output use a new directory under
the session's checkpoint storage and read their result back from it. To control output locations, use the CLI or
call the stage or job directly.
"""
