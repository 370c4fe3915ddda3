"""The jobs: each public function takes ``(spark, base_dir)`` -- the folder of
landed tables -- and returns the job's result as a DataFrame.  The
``*_from`` variants take input DataFrames and parameters instead, so the
same logic runs on any source, including a streaming micro-batch."""
