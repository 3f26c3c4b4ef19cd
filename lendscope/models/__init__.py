"""pyspark.ml stages: preprocessing Estimators and learners MLlib does not provide.

Every stage is DefaultParamsWritable, so a fitted PipelineModel (preprocessing
plus model) saves and loads as one folder.
"""
