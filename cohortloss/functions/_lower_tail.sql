-- Standard normal probability below -abs(z).
exp(-z * z / 2) * CASE WHEN abs(z) < 7.07106781186547 THEN
  ((((((0.0352624965998911 * abs(z) + 0.700383064443688) * abs(z) + 6.37396220353165) * abs(z) + 33.912866078383) * abs(z) + 112.079291497871) * abs(z) + 221.213596169931) * abs(z) + 220.206867912376)
  / (((((((0.0883883476483184 * abs(z) + 1.75566716318264) * abs(z) + 16.064177579207) * abs(z) + 86.7807322029461) * abs(z) + 296.564248779674) * abs(z) + 637.333633378831) * abs(z) + 793.826512519948) * abs(z) + 440.413735824752)
  ELSE 1 / sqrt(2 * pi()) / (abs(z) + 1 / (abs(z) + 2 / (abs(z) + 3 / (abs(z) + 4 / (abs(z) + 0.65))))) END
