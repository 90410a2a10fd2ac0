SELECT DISTINCT provider FROM sales
