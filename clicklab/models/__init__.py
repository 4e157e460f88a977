"""Models as Spark jobs: logistic regression by data-parallel SGD, a boosting loop
over MLlib trees, and MLlib leaf features."""
