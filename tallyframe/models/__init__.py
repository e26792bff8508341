"""Models for purchase data: frequent itemsets, regression, segmentation and recommendations."""
