$kept,
$figures
