"""furlong: race-result analytics on Spark.

Stored result, history and race-card pages become typed tables; each horse's
past form is computed leak-free; races are split into groups for training a
boosted-tree classifier of top-three finish; the model is evaluated with
ROC AUC, average precision and top-k hits; upcoming race cards get ranked picks.
Every operator is a DataFrame -> DataFrame or Column -> Column function, so a
job over thousands of races is one Spark plan.
"""

__version__ = "0.1.0"
