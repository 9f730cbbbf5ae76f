"""Models trained on the ledger: category suggestions, spend forecasting and household segmentation."""
