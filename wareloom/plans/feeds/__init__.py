"""Jobs for the two schemaless JSON feeds: user prices and votes."""
